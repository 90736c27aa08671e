"""Match URLs to allow and block rules with a sort-merge range join using built-in functions.

In reverse domain notation, e.g. ``com.example.www.``, each parent domain is a prefix of the host.
Keys that share a prefix form an interval, and these intervals are either nested or disjoint. One
sweep over the sorted endpoints computes the stack of active rules at each endpoint. URLs are then
sorted together with the endpoints, and each takes the stack of the preceding endpoint.

URLs are merged twice: by host, to find the enclosing domains that have rules, and then by path
within each domain. A host's rules and URLs are therefore never cross-joined or collected in a
single task, so the rules table can be as large as the URL table.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import running_max, running_sum
from tallyhouse.storage.scratch import stage

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` per distinct ``page_id`` and ``url``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest rule wins, with
    ties going to ``block``. A rule without a path matches all paths; one without a host or a valid
    verdict is ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to a ``?`` or ``#``. Both are empty for a URL that is null or has no ``://``.
    Rows with a null ``page_id`` are processed normally. Other columns are ignored.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id", "url", _ascii_lower(host).alias("host"), path.alias("path")
    )
    endpoints_df = _sweep_prefix_intervals(_build_rule_prefixes(rules_df))

    domains_df = _add_enclosing_intervals(
        urls_df, _host_key(F.col("host")), endpoints_df
    ).select(*urls_df.columns, F.explode_outer("stack.prefix").alias("domain"))
    matches_df = _add_enclosing_intervals(
        domains_df, _path_key(F.col("domain"), F.col("path")), endpoints_df
    )
    innermost = F.try_element_at("stack", F.lit(-1))
    rule = innermost["rule"].alias("rule")
    verdict = innermost["verdict"].alias("verdict")
    return (
        matches_df.groupBy(urls_df.columns)
        .agg(F.max(F.struct(F.length(rule), verdict, rule)).alias("best"))
        .select(*urls_df.columns, "best.rule", "best.verdict")
        .fillna({"verdict": default})
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    """Build a path key. Hosts have no slashes, so it can't overlap host keys or other hosts' paths."""
    return F.concat(F.lit("/"), host_key, F.lit("/"), path)


def _build_rule_prefixes(rules_df: DataFrame) -> DataFrame:
    """Return one ``prefix`` row per host, plus one per rule with its ``rule`` and ``verdict``."""
    host = _ascii_lower(F.col("host"))
    path = F.ifnull("path", F.lit(""))
    deduplicated_df = (
        rules_df.filter(
            F.col("host").rlike("^[^/]+$") & F.col("verdict").isin("allow", "block")
        )
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("domain", _host_key(F.col("host")))
    )
    hosts_df = deduplicated_df.select(F.col("domain").alias("prefix")).distinct()
    paths_df = deduplicated_df.select(
        _path_key(F.col("domain"), F.col("path")).alias("prefix"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    return paths_df.unionByName(hosts_df, allowMissingColumns=True)


def _sweep_prefix_intervals(prefixes_df: DataFrame) -> DataFrame:
    """Return each endpoint's ``key`` and the ``stack`` of intervals active from that key onward."""
    entry = F.struct("prefix", "rule", "verdict")
    lower_bound = F.col("prefix").cast("binary")
    # 0xFF never occurs in UTF-8, so this sorts just after all keys with the prefix.
    upper_bound = F.concat(lower_bound, F.lit(b"\xff"))
    events = F.stack(F.lit(2), lower_bound, F.lit(1), upper_bound, F.lit(-1)).alias(
        "key", "step"
    )
    endpoints_df = running_sum(
        prefixes_df.select(entry.alias("entry"), events), [], ["key"], depth="step"
    )
    endpoints_df = stage(endpoints_df, "rule-ends")

    # Each level of the stack holds the entry that was last pushed at that depth.
    depths = range(1, (endpoints_df.agg(F.max("depth")).first()[0] or 1) + 1)
    levels = {
        f"level_{n}": F.expr(f"if(step = 1 AND depth = {n}, entry, NULL)")
        for n in depths
    }
    stack = F.slice(F.array(*levels), 1, F.col("depth").cast("int")).alias("stack")
    return stage(
        running_max(endpoints_df, [], ["key"], **levels).select("key", stack),
        "rule-stacks",
    )


def _add_enclosing_intervals(
    df: DataFrame, key: Column, endpoints_df: DataFrame
) -> DataFrame:
    """Add the ``stack`` of intervals that contain each row's key, outermost first."""
    probes_df = df.withColumns({"key": key.cast("binary"), "is_probe": F.lit(True)})
    markers_df = endpoints_df.selectExpr(
        "key", "false AS is_probe", "struct(key, stack) AS mark"
    )
    combined_df = probes_df.unionByName(markers_df, allowMissingColumns=True)
    forward_filled_df = running_max(
        combined_df, [], ["key", "is_probe"], last_end="mark"
    )
    return forward_filled_df.filter("is_probe").select(*df.columns, "last_end.stack")
