"""Jobs over the device registry: cleaning, cross-tabs, frequent values,
pseudonyms, sampling, wide-column cells and model features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qoscube.operators.ranking import global_row_number
from qoscube.operators.sampling import exact_stratified_sample
from qoscube.sources.tables import read_table

# The content platforms licensed in the fleet, as spelled in the registry.
KNOWN_PLATFORMS = ["halo", "starbridge", "tidewater", "quillon", "meridia"]
CELL_COLUMNS = ["device_provider", "platform", "province", "city", "fw_version"]
EDGE_SPACE = r"(?U)^\s+|\s+$"


def devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "probe_devices")


def clean_registry(df: DataFrame) -> DataFrame:
    """Trim text, blanks to null, maker names lower-cased, unknown firmware filled,
    rows with neither platform nor province dropped."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            t = F.regexp_replace(F.col(f.name), EDGE_SPACE, "")
            cols.append(F.when(t != "", t).alias(f.name))
        else:
            cols.append(F.col(f.name))
    c = df.select(*cols)
    c = c.withColumn("device_provider", F.lower("device_provider")) \
         .withColumn("fw_version", F.coalesce("fw_version", F.lit("unknown")))
    c = c.filter(F.col("platform").isNotNull() | F.col("province").isNotNull())
    return c.select("probe_id", "device_provider", "platform", "province", "city", "fw_version")


def device_registry_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned device registry."""
    return clean_registry(devices(spark, base_dir))


def provider_platform_counts(df: DataFrame, platforms: list[str] = KNOWN_PLATFORMS) -> DataFrame:
    """Devices per maker and known platform (exact text), the rest in ``other_platform``."""
    aggs = [F.count_if(F.coalesce(F.col("platform") == p, F.lit(False))).alias(p) for p in platforms]
    other = ~F.coalesce(F.col("platform").isin(platforms), F.lit(False))
    return df.groupBy(F.coalesce(F.col("device_provider"), F.lit("null")).alias("device_provider")).agg(
        *aggs, F.count_if(other).alias("other_platform"))


# The same cross-tab as plain SQL over the table ``probe_devices``.
PROVIDER_PLATFORM_CROSSTAB_SQL = """
SELECT coalesce(device_provider, 'null') AS device_provider,
       count(*) FILTER (WHERE platform = 'halo') AS halo,
       count(*) FILTER (WHERE platform = 'starbridge') AS starbridge,
       count(*) FILTER (WHERE platform = 'tidewater') AS tidewater,
       count(*) FILTER (WHERE platform = 'quillon') AS quillon,
       count(*) FILTER (WHERE platform = 'meridia') AS meridia,
       count(*) FILTER (WHERE platform IS NULL
                        OR platform NOT IN ('halo', 'starbridge', 'tidewater', 'quillon', 'meridia')) AS other_platform
FROM probe_devices
GROUP BY 1
"""


def provider_platform_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-tab of registered devices by maker and content platform."""
    return provider_platform_counts(devices(spark, base_dir))


def frequent_values(df: DataFrame, columns: list[str], support: float = 0.2) -> DataFrame:
    """Values reaching ``support`` share of rows in each column, found in one pass.

    Uses the one-pass frequent-items sketch: every frequent value is returned,
    false positives are allowed, and its memory is bounded by 1 / support.
    """
    found = df.select(*columns).stat.freqItems(columns, support)
    parts = [found.select(F.lit(c).alias("column_name"),
                          F.explode(F.col(f"{c}_freqItems").cast("array<string>")).alias("item"))
             for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def frequent_device_values(spark: SparkSession, base_dir: str, support: float = 0.2) -> DataFrame:
    """Frequent makers and firmware versions of the registry."""
    return frequent_values(devices(spark, base_dir), ["device_provider", "fw_version"], support)


def pseudonyms(df: DataFrame) -> DataFrame:
    """Digests, checksum bucket and MAC-derived numbers for every device."""
    pid = F.col("probe_id")
    crc = F.crc32(pid)
    mac = F.regexp_replace(F.col("mac"), ":", "")
    mac_num = F.when(mac.rlike("^[0-9A-Fa-f]{12}$"), F.conv(mac, 16, 10).cast("bigint"))
    return df.select(
        "probe_id", F.md5(pid).alias("md5_hex"), F.sha2(pid, 256).alias("sha256_hex"),
        crc.cast("bigint").alias("crc"), F.base64(F.encode(pid, "UTF-8")).alias("b64"),
        F.pmod(crc, F.lit(64)).cast("int").alias("bucket"), mac_num.alias("mac_num"),
        mac_num.bitwiseAND(F.lit(0xFFFFFF)).alias("nic_part"),
        F.shiftright(mac_num, 24).alias("oui_part"))


def probe_id_pseudonymise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stable pseudonyms and hardware numbers of registered devices."""
    return pseudonyms(devices(spark, base_dir))


def stratified_device_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                             seed: int = 42) -> DataFrame:
    """Exactly round(fraction x n) devices from each platform stratum, reproducibly."""
    d = devices(spark, base_dir).select("probe_id", "platform")
    return exact_stratified_sample(d, "platform", "probe_id", fraction, seed)


def to_cells(df: DataFrame, key: str = "probe_id", columns: list[str] = CELL_COLUMNS) -> DataFrame:
    """Rows to keyed cells (row_key, column_name, cell_value); null values give no cell."""
    cells = df.select(key, *columns).unpivot([key], columns, "column_name", "cell_value")
    return cells.filter(F.col("cell_value").isNotNull()).select(
        F.col(key).alias("row_key"), "column_name", "cell_value")


def from_cells(cells: DataFrame, columns: list[str] = CELL_COLUMNS, key: str = "probe_id") -> DataFrame:
    """Keyed cells back to rows, null where a cell is missing."""
    return (cells.groupBy("row_key").pivot("column_name", columns).agg(F.first("cell_value"))
            .withColumnRenamed("row_key", key))


def device_wide_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry as wide-column cells."""
    return to_cells(devices(spark, base_dir))


def feature_encoding(df: DataFrame, as_of=dt.datetime(2026, 3, 2)) -> DataFrame:
    """Platform index and indicators, age in days, age buckets and exact age quartiles."""
    plat_counts = df.filter(F.col("platform").isNotNull()).groupBy("platform").agg(
        F.count(F.lit(1)).alias("_c"))
    # One row per distinct platform: ranking it is a small job.
    ranked = plat_counts.select("platform", (F.row_number().over(
        Window.orderBy(F.col("_c").desc(), F.col("platform").asc())) - 1).cast("int").alias("platform_index"))
    k = ranked.count()
    rows = df.join(F.broadcast(ranked), "platform", "left").withColumn(
        "platform_index", F.coalesce(F.col("platform_index"), F.lit(k)).cast("int"))
    onehot = F.transform(F.sequence(F.lit(0), F.lit(k - 1)) if k > 0 else F.array().cast("array<int>"),
                         lambda i: F.when(i == F.col("platform_index"), F.lit(1.0)).otherwise(F.lit(0.0)))
    age = F.floor((F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("registered_at")) / 86_400_000_000)
    rows = rows.withColumn("platform_onehot", onehot).withColumn("age_days", age.cast("int"))
    bucket = (F.when(F.col("age_days").isNull() | (F.col("age_days") < 0), F.lit(None)).when(F.col("age_days") < 180, 0)
              .when(F.col("age_days") < 365, 1).when(F.col("age_days") < 730, 2).otherwise(3))
    rows = rows.withColumn("age_bucket", bucket.cast("int"))
    n = rows.count()
    rows = global_row_number(rows, [F.col("age_days").asc_nulls_first(), F.col("probe_id").asc()], "_r")
    return rows.select(
        "probe_id", "platform_index", "platform_onehot", "age_days", "age_bucket",
        F.floor(F.lit(4) * (F.col("_r") - 1) / F.lit(max(n, 1))).cast("int").alias("age_quartile"),
        F.concat(F.col("platform_onehot"), F.array(F.col("age_days").cast("double"))).alias("features"))


def device_feature_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device attributes encoded as model features."""
    return feature_encoding(devices(spark, base_dir))
