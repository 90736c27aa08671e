"""Reports on cleaned sales: rankings, period rollups, revenue mix, estimates and samples."""
