"""Web access log jobs: loading, address-to-region lookups and traffic counts.

Tables: ``access_log`` (one row per request, copies share a ``req_id``) and
``ip_ranges`` (address ranges with their region).

Lookups use the lenient address fold of ``quarry.functions.ipv4`` and a
disjoint copy of the range table (``normalize_ranges``), so each address gets
the region of the containing range with the lowest start (then end, then
province).  Counting jobs first reduce the log to one row per address number
with its request count; the map-side partial aggregate absorbs the proxy
address that sends a large share of all requests, and only the distinct
addresses meet the range table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import utc_day, utc_hour
from quarry.functions.ipv4 import dotted_number, strict_ipv4_number
from quarry.operators.aggregate import count_by
from quarry.operators.graph import pagerank
from quarry.operators.ranges import normalize_ranges, range_lookup, range_overlaps, valid_ranges
from quarry.operators.ranking import top_k, top_k_per_group
from quarry.session import checkpoint_root, lasting_dir, new_run_dir
from quarry.sinks.files import write_table
from quarry.sinks.jdbc import append_by_position
from quarry.sinks.keyed import merge_keyed, read_keyed
from quarry.sources.tables import SCHEMAS, read_table

# HyperLogLog precision for distinct-address estimates: 2^14 buckets, about
# 0.8% relative standard error.
HLL_LG_K = 14

# Session settings naming the database that ``ip_province_counts`` appends
# to; without a URL the counts are only returned.
JDBC_URL_CONF = "spark.quarry.jdbc.url"
JDBC_TABLE_CONF = "spark.quarry.jdbc.table"
JDBC_USER_CONF = "spark.quarry.jdbc.user"
JDBC_PASSWORD_CONF = "spark.quarry.jdbc.password"

def _lookup_sql(source: str, select: str) -> str:
    """DuckDB statement labelling the usable rows of ``source`` with the
    winning range's province and city, then running ``select`` over them."""
    return f"""
WITH ip AS (
  SELECT row_number() OVER () AS _row, *,
         list_reduce(list_prepend(0::BIGINT, list_transform(string_split(ip, '.'), lambda p: CAST(p AS BIGINT))),
                     lambda a, p: (a << 8) | p) AS ip_num
  FROM {source} WHERE regexp_matches(ip, '^[0-9]+(\\.[0-9]+)*$')),
r AS (SELECT * FROM ip_ranges WHERE start_ip <= end_ip),
hit AS (
  SELECT ip._row, count(r.start_ip) AS n_hit,
         arg_min_null(r.province, (r.start_ip, r.end_ip, r.province)) AS province_hit,
         arg_min_null(r.city, (r.start_ip, r.end_ip, r.province, r.range_id)) AS city_hit
  FROM ip LEFT JOIN r ON ip.ip_num BETWEEN r.start_ip AND r.end_ip GROUP BY ip._row),
labelled AS (
  SELECT ip.*, n_hit, CASE WHEN n_hit = 0 THEN '' ELSE province_hit END AS prov,
         CASE WHEN n_hit = 0 THEN NULL ELSE city_hit END AS city_label
  FROM ip JOIN hit USING (_row))
{select}
"""


_DISTINCT_LOG = "(SELECT DISTINCT * FROM access_log)"

# Requests per province of the client address, fewest first (DuckDB dialect).
IP_PROVINCE_COUNTS_SQL = _lookup_sql(
    "access_log", "SELECT prov AS province, count(*) AS cnt FROM labelled GROUP BY 1 ORDER BY cnt, province"
)

# Every usable request with its address number and province.
ACCESS_LOG_ENRICHED_SQL = _lookup_sql(
    "access_log", "SELECT req_id, log_time, ip, ip_num, prov AS province FROM labelled"
)

# Distinct requests per province and city.
PROVINCE_CITY_COUNTS_SQL = _lookup_sql(
    _DISTINCT_LOG,
    "SELECT prov AS province, city_label AS city, count(DISTINCT req_id) AS cnt FROM labelled GROUP BY 1, 2",
)

# Distinct requests and distinct address numbers per province.
PROVINCE_DISTINCT_IPS_SQL = _lookup_sql(
    _DISTINCT_LOG,
    "SELECT prov AS province, count(DISTINCT req_id) AS cnt, count(DISTINCT ip_num) AS ips"
    " FROM labelled GROUP BY 1",
)

# Distinct requests per UTC day and province.
PROVINCE_DAILY_COUNTS_UPSERT_SQL = _lookup_sql(
    _DISTINCT_LOG,
    "SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, prov AS province, count(DISTINCT req_id) AS cnt"
    " FROM labelled GROUP BY 1, 2",
)

# Address numbers in no range, with their distinct requests.
UNMATCHED_IPS_SQL = _lookup_sql(
    _DISTINCT_LOG, "SELECT ip_num, count(DISTINCT req_id) AS cnt FROM labelled WHERE n_hit = 0 GROUP BY 1"
)

# Requests per UTC hour and province of the client address, every row counted.
PROVINCE_HOURLY_COUNTS_SQL = _lookup_sql(
    "access_log",
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', log_time))) AS hour, prov AS province,"
    " count(*) AS cnt FROM labelled GROUP BY 1, 2",
)

# Ten client addresses, as written, with the most distinct requests.
TOP_CLIENT_IPS_SQL = """
SELECT ip, count(DISTINCT req_id) AS cnt FROM access_log WHERE ip IS NOT NULL
GROUP BY ip ORDER BY cnt DESC, ip LIMIT 10
"""

# Distinct requests per UTC hour and status.
HOURLY_STATUS_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', log_time))) AS hour, status, count(DISTINCT req_id) AS cnt
FROM access_log GROUP BY 1, 2
"""

# The three most requested paths of each host.
HOST_TOP_PATHS_SQL = """
SELECT host, CAST(rnk AS INTEGER) AS rnk, path, cnt FROM (
  SELECT host, path, count(DISTINCT req_id) AS cnt,
         row_number() OVER (PARTITION BY host ORDER BY count(DISTINCT req_id) DESC, path) AS rnk
  FROM access_log GROUP BY 1, 2) WHERE rnk <= 3
"""

# Disjoint ranges, each address keeping its first containing range's province.
IP_RANGES_NORMALIZE_SQL = """
WITH r AS (SELECT start_ip, end_ip, province FROM ip_ranges WHERE start_ip <= end_ip),
o AS (SELECT *, max(end_ip) OVER (ORDER BY start_ip, end_ip, province
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT CASE WHEN seen IS NULL THEN start_ip ELSE greatest(start_ip, seen + 1) END AS start_ip, end_ip, province
FROM o WHERE seen IS NULL OR greatest(start_ip, seen + 1) <= end_ip
"""

# Pairs of ranges that share addresses, with the number shared.
IP_RANGE_OVERLAPS_SQL = """
WITH r AS (SELECT range_id, start_ip, end_ip FROM ip_ranges WHERE start_ip <= end_ip)
SELECT a.range_id AS range_id_a, b.range_id AS range_id_b,
       least(a.end_ip, b.end_ip) - greatest(a.start_ip, b.start_ip) + 1 AS overlap
FROM r a JOIN r b ON a.range_id < b.range_id AND a.start_ip <= b.end_ip AND b.start_ip <= a.end_ip
"""

# Valid requests once per req_id, with the strict address number.
ACCESS_LOG_LOAD_SQL = """
SELECT DISTINCT req_id, log_time, ip,
       CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) AS ip_num,
       host, path, user_agent, referer, status, bytes
FROM access_log
WHERE regexp_matches(ip, '^[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}$')
  AND CAST(split_part(ip, '.', 1) AS INT) <= 255 AND CAST(split_part(ip, '.', 2) AS INT) <= 255
  AND CAST(split_part(ip, '.', 3) AS INT) <= 255 AND CAST(split_part(ip, '.', 4) AS INT) <= 255
"""

_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def usable_requests(log: DataFrame) -> DataFrame:
    """Requests whose address folds to a number, with ``ip_num`` added."""
    return log.withColumn("ip_num", dotted_number(F.col("ip"))).where(F.col("ip_num").isNotNull())


def unique_requests(log: DataFrame) -> DataFrame:
    """One row per ``req_id``.

    Rows sharing a ``req_id`` are whole copies, so distinct rows are distinct
    requests.  ``distinct`` groups on the row itself and stays a hash
    aggregate, where keeping the first of each ``req_id`` would fall back to
    a sort-based aggregate for string columns.
    """
    return log.distinct()


def province_ranges(ranges: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Disjoint ranges labelled with province (and ``extra`` columns).

    Ranges equal in start, end and province are told apart by ``range_id``,
    the earliest line of the range file winning.
    """
    order = ("province", "range_id")
    return normalize_ranges(ranges, order=order).select("start_ip", "end_ip", "province", *extra)


def label_provinces(facts: DataFrame, ranges: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``province`` ('' when no range holds ``ip_num``) and ``extra``
    range columns (null when none does) to every row of ``facts``."""
    return range_lookup(
        facts,
        "ip_num",
        province_ranges(ranges, extra),
        ["province", *extra],
        defaults={"province": ""},
        size_from=valid_ranges(ranges),
    )


def requests_per_address(log: DataFrame, distinct_requests: bool) -> DataFrame:
    """Usable requests reduced to (``ip_num``, ``cnt``), one row per number.

    Where every row counts, rows are counted by address as written first, so
    each distinct spelling is folded to its number once.  Distinct requests are
    folded first: their shuffle is large, and cheaper with numbers than text.
    """
    if distinct_requests:
        return count_by(unique_requests(usable_requests(log).select("req_id", "ip_num")), ["ip_num"])
    spellings = usable_requests(count_by(log, ["ip"]))
    return spellings.groupBy("ip_num").agg(F.sum("cnt").alias("cnt"))


def province_counts(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Requests per province, every row counted, fewest first."""
    per_address = requests_per_address(log, distinct_requests=False)
    labelled = label_provinces(per_address, ranges)
    return (
        labelled.groupBy("province")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
        .orderBy(F.asc("cnt"), F.asc("province"))
    )


def ip_province_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per province of the client address, fewest first.

    When the session names a database (``spark.quarry.jdbc.url`` and
    ``spark.quarry.jdbc.table``), the counts are also appended to that
    existing two-column table by position; each run appends again.
    """
    counts = province_counts(read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges"))
    url = spark.conf.get(JDBC_URL_CONF, None)
    if url:
        props = {}
        for key, conf in (("user", JDBC_USER_CONF), ("password", JDBC_PASSWORD_CONF)):
            value = spark.conf.get(conf, None)
            if value:
                props[key] = value
        append_by_position(counts, url, spark.conf.get(JDBC_TABLE_CONF), props)
    return counts


def access_log_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every usable request with its address number and province."""
    log = usable_requests(read_table(spark, root, "access_log")).select(
        "req_id", "log_time", "ip", "ip_num"
    )
    return label_provinces(log, read_table(spark, root, "ip_ranges"))


def province_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per province and city of the client address."""
    log, ranges = read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges")
    labelled = label_provinces(requests_per_address(log, distinct_requests=True), ranges, extra=("city",))
    return labelled.groupBy("province", "city").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def province_distinct_ips(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests and distinct addresses per province; after the
    per-address reduction every row is one distinct address."""
    log, ranges = read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges")
    labelled = label_provinces(requests_per_address(log, distinct_requests=True), ranges)
    return labelled.groupBy("province").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("ips")
    )


def daily_address_sketches(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per (UTC day, province): distinct requests and a HyperLogLog sketch of
    the distinct address numbers.  Sketches merge, so a dashboard can keep
    this table and estimate distinct addresses over any range of days with
    ``hll_union_agg`` instead of rescanning the log."""
    requests = unique_requests(usable_requests(log).select("req_id", "log_time", "ip_num"))
    labelled = label_provinces(requests.withColumn("day", utc_day(F.col("log_time"))), ranges)
    return labelled.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("cnt"), F.hll_sketch_agg("ip_num", HLL_LG_K).alias("ip_sketch")
    )


def approx_distinct_ips_per_province(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per province, exact, and an HLL estimate of its
    distinct addresses, merged from the daily sketches.  Sketches combine per
    task, so no set of addresses is ever shuffled; a request has one time and
    so one day, which keeps the summed request counts exact."""
    log, ranges = read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges")
    daily = daily_address_sketches(log, ranges)
    return daily.groupBy("province").agg(
        F.sum("cnt").cast("bigint").alias("cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("ip_sketch")).alias("ips"),
    )


def approx_distinct_visitors_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per host, exact, and an HLL estimate of its distinct client addresses as written."""
    log = unique_requests(
        read_table(spark, root, "access_log").where(F.col("ip").isNotNull()).select("req_id", "host", "ip")
    )
    return log.groupBy("host").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", HLL_LG_K)).alias("visitors"),
    )


def province_daily_counts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per (UTC day, province), merged into a table keyed by
    (day, province) and partitioned by day, replacing stored counts.  A
    rerun over the same log leaves the same table."""
    log, ranges = read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges")
    return upsert_daily_counts(log, ranges, lasting_dir(spark, "province_daily_counts_upsert"))


def daily_province_counts(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct requests per (UTC day, province)."""
    requests = unique_requests(usable_requests(log).select("req_id", "log_time", "ip_num"))
    daily = count_by(requests.withColumn("day", utc_day(F.col("log_time"))), ["day", "ip_num"])
    labelled = label_provinces(daily, ranges)
    return labelled.groupBy("day", "province").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def upsert_daily_counts(log: DataFrame, ranges: DataFrame, table: str) -> DataFrame:
    """Merge the daily counts into the table at ``table`` and return the table's content."""
    counts = daily_province_counts(log, ranges)
    merge_keyed(counts.select("province", "cnt", "day"), table, ["day", "province"])
    return read_keyed(log.sparkSession, table, _DAILY_SCHEMA).select("day", "province", "cnt")


def unmatched_ips(spark: SparkSession, root: str) -> DataFrame:
    """Address numbers that no valid range holds, with distinct requests."""
    log, ranges = read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges")
    per_address = requests_per_address(log, distinct_requests=True)
    marked = range_lookup(
        per_address,
        "ip_num",
        normalize_ranges(ranges, order=("range_id",)).select("start_ip", "end_ip", "range_id"),
        ["range_id"],
        size_from=valid_ranges(ranges),
    )
    return marked.where(F.col("range_id").isNull()).select("ip_num", "cnt")


def province_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC hour and province, every row counted: the batch
    answer that the hourly streaming windows converge to for closed hours."""
    log, ranges = read_table(spark, root, "access_log"), read_table(spark, root, "ip_ranges")
    hourly = count_by(
        usable_requests(log).select(utc_hour(F.col("log_time")).alias("hour"), "ip_num"), ["hour", "ip_num"]
    )
    labelled = label_provinces(hourly, ranges)
    return labelled.groupBy("hour", "province").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """The ten client addresses, as written, with the most distinct requests."""
    log = unique_requests(read_table(spark, root, "access_log").where(F.col("ip").isNotNull()).select("req_id", "ip"))
    return top_k(count_by(log, ["ip"]), 10, [F.desc("cnt"), F.asc("ip")])


def hourly_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per UTC hour and HTTP status."""
    log = unique_requests(read_table(spark, root, "access_log").select("req_id", "log_time", "status"))
    return count_by(log.withColumn("hour", utc_hour(F.col("log_time"))), ["hour", "status"])


def host_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """The three most requested paths of each host, ties by path."""
    log = unique_requests(read_table(spark, root, "access_log").select("req_id", "host", "path"))
    counts = count_by(log, ["host", "path"])
    return top_k_per_group(counts, ["host"], [F.desc("cnt"), F.asc("path")], 3).select(
        "host", "rnk", "path", "cnt"
    )


def ip_ranges_normalize(spark: SparkSession, root: str) -> DataFrame:
    """The range table made disjoint, each address keeping the province of its first containing range."""
    return normalize_ranges(read_table(spark, root, "ip_ranges")).select("start_ip", "end_ip", "province")


def ip_range_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of valid ranges sharing addresses, with the number shared; a check on the range file."""
    return range_overlaps(read_table(spark, root, "ip_ranges"))


def host_links(log: DataFrame) -> DataFrame:
    """Requests per (``src`` referer host, ``dst`` host); ``src`` is null for
    requests without an http(s) referer, so every host appears."""
    ref_host = F.lower(F.regexp_extract(F.col("referer"), r"^https?://([^/:?#]*)", 1))
    linked = F.coalesce(F.col("referer").rlike(r"^https?://"), F.lit(False))
    return count_by(
        log.select(F.when(linked, ref_host).alias("src"), F.lower("host").alias("dst")), ["src", "dst"]
    )


def host_link_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of hosts over referer-to-host links, one row per host.

    The log is read and de-duplicated once, reduced to per-link counts and
    checkpointed; edges and the node list both come from that small table.
    """
    log = unique_requests(read_table(spark, root, "access_log").select("req_id", "host", "referer"))
    checkpoint_root(spark)
    links = host_links(log).checkpoint(eager=True)
    edges = links.where(F.col("src").isNotNull()).select("src", "dst", F.col("cnt").cast("double").alias("w"))
    nodes = links.select(F.col("dst").alias("node")).unionByName(edges.select(F.col("src").alias("node")))
    return pagerank(edges, nodes).select(F.col("node").alias("host"), "rank")


def load_requests(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into valid requests (once per ``req_id``, with the
    strict ``ip_num``) and rejected rows, as received, with a reason.

    Copies of a request are identical, so validity is checked before the
    de-duplication and only valid rows are shuffled by ``req_id``.
    """
    checked = log.withColumn("ip_num", strict_ipv4_number(F.col("ip")))
    columns = [f.name for f in SCHEMAS["access_log"].fields]
    good = unique_requests(checked.where(F.col("ip_num").isNotNull())).select(*columns[:3], "ip_num", *columns[3:])
    reason = F.when(F.col("ip").isNull(), F.lit("null ip")).otherwise(F.lit("malformed ip"))
    bad = checked.where(F.col("ip_num").isNull()).drop("ip_num").withColumn("reason", reason)
    return good, bad


def access_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests to a table partitioned by UTC day, rejected rows with a
    reason to a quarantine folder.  Returns the stored valid requests."""
    out = new_run_dir(spark, "access_log_load")
    return load_access_log(read_table(spark, root, "access_log"), f"{out}/requests", f"{out}/quarantine")


def load_access_log(log: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write valid requests, once per ``req_id``, to ``table`` with one
    folder per UTC day, and rejected rows with a reason to ``quarantine``.
    Returns the stored requests."""
    good, bad = load_requests(log)
    # Each day's rows come together in files of even size, several for a large day.
    write_table(good.withColumn("day", utc_day(F.col("log_time"))).hint("rebalance", "day"), table, partition_by=["day"])
    write_table(bad, quarantine)
    return log.sparkSession.read.schema(good.schema).parquet(table).select(*good.columns)
