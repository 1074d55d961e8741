"""URL allowlist and blocklist matching as a sort-merge range join, using only native Spark expressions.

With its labels reversed, a host is a prefix of all its subdomains, and a prefix is an interval of sorted keys. These
intervals nest, so a sweep over the sorted keys and interval endpoints needs only a stack to track the active rules.
The first sweep finds the rule hosts matching each URL, and the second finds the longest matching path for each host.
Neither side is broadcast or collected, so lists can be any size and one host may account for most pages or rules.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.search import with_bucket_index
from tabwright.llm.workspace import materialize
from tabwright.runtime import get_shuffle_partitions

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
VERDICTS = ("allow", "block")
RANGES_PER_TASK = 4
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 16
MAX_BOUNDARY_BYTES = 256
PUSH, PROBE, POP = 1, 0, -1


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def reversed_host_key(host: Column) -> Column:
    """Convert ``example.com`` to ``com.example.``. The trailing dot prevents a prefix match on ``com.examples.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Convert a small mapping like ``{"example.com/ads/": "block"}`` to rows of ``host``, ``path`` and ``verdict``."""
    rules = [(*rule.partition("/"), verdict) for rule, verdict in verdicts.items()]
    rows = F.array(
        *[
            F.struct(*map(F.lit, (host, slash + rest, verdict)))
            for host, slash, rest, verdict in rules
        ]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(
            rows.cast("array<struct<host: string, path: string, verdict: string>>")
        )
    )


def _sample_range_boundaries(probes: DataFrame) -> list[bytes]:
    """Estimate balanced range boundaries from a bounded sample of probe keys. They do not affect the join result."""
    num_ranges = min(
        RANGES_PER_TASK * get_shuffle_partitions(probes.sparkSession), MAX_RANGES
    )
    sample = probes.select(
        F.substring("key", 1, MAX_BOUNDARY_BYTES), F.xxhash64("key").alias("draw")
    )
    sample = sample.sample(
        min(1.0, 2 * num_ranges * SAMPLES_PER_RANGE / max(probes.count(), 1)), seed=0
    )
    keys = sorted(
        bytes(key)
        for key, _ in sample.orderBy("draw").take(num_ranges * SAMPLES_PER_RANGE)
    )
    return sorted(set(keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))


def longest_prefix_join(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``probes`` (``key``, ``probe``) to the ``entry`` of the longest ``prefix`` matching its key.

    Each key range is swept independently, with a push and a pop event for every interval that overlaps it. The
    stack height is the running sum of pushes and pops; the top is the latest push that reached that height.
    """
    probes = probes.withColumn("key", F.col("key").cast("binary"))
    boundaries = _sample_range_boundaries(probes)
    boundary_array = F.expr(
        "cast(array({}) AS array<binary>)".format(
            ", ".join(f"X'{boundary.hex()}'" for boundary in boundaries)
        )
    )

    # The byte FF never occurs in UTF-8, so every key that starts with a prefix sorts below this upper bound.
    intervals = prefixes.selectExpr(
        "binary(prefix) AS low", "concat(binary(prefix), X'FF') AS high", "entry"
    )
    for endpoint in ("low", "high"):
        intervals = with_bucket_index(
            intervals,
            f"{endpoint}_range",
            boundary_array,
            F.col(endpoint),
            len(boundaries),
        )
    interval_events = intervals.withColumn(
        "range", F.explode(F.sequence("low_range", "high_range"))
    ).selectExpr(
        "range",
        f"stack(2, low, {PUSH}, entry, high, {POP}, null) AS (key, step, entry)",
    )
    probe_events = with_bucket_index(
        probes, "range", boundary_array, F.col("key"), len(boundaries)
    ).withColumn("step", F.lit(PROBE))

    def build_running_window(*partition_cols: str) -> Window:
        window = Window.partitionBy("range", *partition_cols).orderBy(
            "key", F.desc("step")
        )
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    return (
        probe_events.unionByName(interval_events, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(build_running_window()))
        .withColumn(
            "entry",
            F.last("entry", ignorenulls=True).over(build_running_window("height")),
        )
        .filter(F.col("step") == PROBE)
        .select("probe", "entry")
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Normalize, filter and deduplicate rules by host and path. ``block`` sorts after ``allow``, so it overrides it."""
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        ~F.col("host").rlike("[/?#]")
        & ~F.col("path").rlike("[?#]")
        & F.col("verdict").isin(*VERDICTS)
    )
    return (
        rules.filter(is_valid)
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``), returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path follows up to ``?``
    or ``#``. Both are empty for a null URL or one without ``://``. A rule (``host``, ``path``, ``verdict``) matches
    its host and all subdomains if its path is a prefix of the URL path. The longest rule takes precedence, then the
    longer host, then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null rule path matches all paths; a rule with no host or an unknown verdict matches nothing. URLs are never
    truncated. Duplicate rows and null ids are preserved, other columns are ignored, and either table may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = _prepare_rules(rules)
    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, URL_PARTS_PATTERN, 1))
    path = F.regexp_extract(url, URL_PARTS_PATTERN, 2)
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Salt the keys so identical URLs can span ranges. No host or path contains "?", so the salt matches no rule.
    salt = F.concat(F.lit("?"), F.hex(F.hash("page_id", "path")))

    host_prefixes = (
        rules.select(reversed_host_key(F.col("host")).alias("prefix"))
        .distinct()
        .withColumn("entry", F.col("prefix"))
    )
    host_probes = pages.select(
        F.concat(reversed_host_key(F.col("host")), salt).alias("key"),
        F.struct("*").alias("probe"),
    )
    host_matches = materialize(
        longest_prefix_join(host_probes, host_prefixes).select("probe.*", "entry"),
        "listed-hosts",
    )

    # Probe the most specific matching host and its parent domains. An unmatched page gets one placeholder probe.
    path_probes = host_matches.withColumn(
        "level", F.expr(r"explode(sequence(1, nvl(regexp_count(entry, '[.]'), 1)))")
    ).select(
        F.concat(
            F.expr("nvl(substring_index(entry, '.', level) || './', '?')"), "path", salt
        ).alias("key"),
        F.struct("page_id", "host", "path", "level").alias("probe"),
    )
    rule_name = F.concat("host", "path")
    path_prefixes = rules.select(
        F.concat(reversed_host_key(F.col("host")), F.lit("/"), "path").alias("prefix"),
        F.struct(
            F.length(rule_name), F.length("host"), rule_name.alias("rule"), "verdict"
        ).alias("entry"),
    )
    return (
        longest_prefix_join(path_probes, path_prefixes)
        .groupBy("probe.page_id", "probe.host", "probe.path")
        .agg(
            F.max("entry").alias("best"),
            F.count_if(F.col("probe.level") == 1).alias("rows"),
        )
        .withColumn("row", F.expr("explode(sequence(1, rows))"))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
