"""Quality checks and profiles of measurement tables.

Analysis uses stricter bounds than extraction: years in [1000, 2025] and
widths in (0, 10] mm.  Every profile is an ordinary aggregate (partial on
the map side, final after the shuffle), so a hot site or species does not
gather its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from xylem.operators.relational import distinct_counts
from xylem.session import checkpoint_root, materialize

# Analysis bounds.
MIN_YEAR = 1000
MAX_YEAR = 2025
MAX_WIDTH_MM = 10.0


def valid_flag():
    y, w = F.col("year"), F.col("ring_width_mm")
    return F.coalesce(y.between(MIN_YEAR, MAX_YEAR) & (w > 0) & (w <= MAX_WIDTH_MM), F.lit(False))


def problematic_flag():
    y, w = F.col("year"), F.col("ring_width_mm")
    return F.coalesce((y < MIN_YEAR) | (y > MAX_YEAR) | (w <= 0) | (w > MAX_WIDTH_MM),
                      F.lit(False))


def flag_quality(meas: DataFrame) -> DataFrame:
    """Add ``valid`` and ``problematic``; a row with a NULL and no broken bound is neither."""
    return meas.withColumn("valid", valid_flag()).withColumn("problematic", problematic_flag())


def valid_rows(meas: DataFrame) -> DataFrame:
    return meas.where(valid_flag())


def validate_measurements(meas: DataFrame, clean_path: str | None = None,
                          quarantine_path: str | None = None) -> DataFrame:
    """Every row with a quarantine reason, or NULL when it passes.

    Reasons in order: ``duplicate`` (an exact repeat beyond the first),
    ``year``, ``width``, ``coordinates``.  Exact copies are counted with a
    grouped count over all columns (combined on the map side, so a row
    repeated millions of times is still spread over many tasks) and each
    group is expanded back into its copies, the first of which is judged
    by the value checks and the rest marked ``duplicate``.  With paths,
    clean and quarantined rows are written to separate tables.
    """
    cols = meas.columns
    counted = meas.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    j = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))
                       .alias("_copy"))
    y, w = F.col("year"), F.col("ring_width_mm")
    reason = (F.when(F.col("_copy") > 1, "duplicate")
              .when(y.isNull() | ~y.between(MIN_YEAR, MAX_YEAR), "year")
              .when(w.isNull() | (w <= 0) | (w > MAX_WIDTH_MM), "width")
              .when(F.col("lat").isNull() | F.col("lon").isNull(), "coordinates"))
    out = j.withColumn("reason", reason).drop("_copy")
    if clean_path or quarantine_path:
        checkpoint_root(meas.sparkSession)
        out = out.checkpoint(eager=True)
        if clean_path:
            out.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite") \
                .parquet(clean_path)
        if quarantine_path:
            out.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                quarantine_path)
    return out


def site_chronology(meas: DataFrame) -> DataFrame:
    """Mean valid width and row count per site code and year (no detrending)."""
    v = valid_rows(meas).where(F.col("site_code").isNotNull())
    return v.groupBy("site_code", "year").agg(F.avg("ring_width_mm").alias("mean_width"),
                                              F.count(F.lit(1)).alias("n"))


def exact_quantiles(counted: DataFrame, by: str, value: str, shares: list[float], bins_per_unit: int = 1000) -> DataFrame:
    """(``by``, n, qs): rows per group and the values at ``shares`` of its order, linearly interpolated.

    ``counted`` has each distinct value of a group once, with its number of
    rows in ``n``.  Values are counted in narrow bins first, and only the bins that hold a
    wanted place are put in order, so no task gets all values of a group.
    """
    binned = counted.withColumn("bin", F.floor(F.col(value) * bins_per_unit))
    upto = lambda *group: Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bins = binned.groupBy(by, "bin").agg(F.sum("n").alias("n")).select(
        by, "bin", F.sum("n").over(upto(by).orderBy("bin")).alias("end"), F.col("n").alias("held"),
        F.sum("n").over(Window.partitionBy(by)).alias("total"))
    at = [F.lit(p) * (F.col("total") - 1) for p in shares]
    places = F.array(*[f(x).cast("bigint") for x in at for f in (F.floor, F.ceil)])
    inside = lambda start, end: F.exists("places", lambda p: (p >= start) & (p < end))
    wanted = bins.withColumn("places", places).withColumn("start", F.col("end") - F.col("held")).where(
        inside(F.col("start"), F.col("end"))).select(by, "bin", "start", "total", "places")
    ordered = binned.join(wanted, [by, "bin"]).withColumn("last", F.col("start") + F.sum("n").over(upto(by, "bin").orderBy(value)))
    found = ordered.where(inside(F.col("last") - F.col("n"), F.col("last"))).groupBy(by).agg(
        F.first("total").alias("n"), *[F.max(F.when((F.col("places")[i] >= F.col("last") - F.col("n")) & (F.col("places")[i] < F.col("last")),
                                                  F.col(value))).alias(f"v{i}") for i in range(2 * len(shares))])

    def between(p: float, low: Column, high: Column) -> Column:
        place = F.lit(p) * (F.col("n") - 1)
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return found.select(by, "n", F.array(*[between(p, F.col(f"v{2 * i}"), F.col(f"v{2 * i + 1}")) for i, p in enumerate(shares)]).alias("qs"))


def box_stats(meas: DataFrame, by: str = "location", min_n: int = 11) -> DataFrame:
    """Box-plot statistics of valid widths per group with at least ``min_n`` rows.

    Quartiles interpolate linearly between order statistics; whiskers are
    the furthest values within 1.5 IQR of the quartiles.  Fences are
    computed per group and joined back (one small row per group).  Equal
    widths of a group are counted once, for all steps.
    """
    v = valid_rows(meas).where(F.col(by).isNotNull()).groupBy(by, "ring_width_mm").agg(F.count(F.lit(1)).alias("n"))
    q = exact_quantiles(v, by, "ring_width_mm", [0.25, 0.5, 0.75])
    q = q.where(F.col("n") >= min_n).select(
        by, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    x = F.col("ring_width_mm")
    w = v.join(q.select(by, lo.alias("lo"), hi.alias("hi")), by).groupBy(by).agg(
        F.min(F.when(x >= F.col("lo"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("hi"), x)).alias("whisker_high"),
        F.sum(F.when((x < F.col("lo")) | (x > F.col("hi")), F.col("n")).otherwise(0)).alias("n_outliers"))
    return q.join(w, by).select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                                "n_outliers")


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of a column with empty bins kept.

    Bin edges are ``lo + i * (hi - lo) / bins``; values on an inner edge go
    to the bin on its right and the maximum goes to the last bin, as NumPy
    counts them.  A constant column spans value - 0.5 to value + 0.5.
    """
    v = df.select(F.col(col).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v"))
    mn, mx = v.agg(F.min("v"), F.max("v")).collect()[0]
    spark = df.sparkSession
    if mn is None:
        return spark.createDataFrame([], "column string, bin int, lo double, hi double, n bigint")
    lo, hi = (mn - 0.5, mx + 0.5) if mn == mx else (mn, mx)
    step = (hi - lo) / bins
    edge = lambda i: F.when(i >= bins, F.lit(hi)).otherwise(i * F.lit(step) + F.lit(lo))
    i0 = F.floor((F.col("v") - F.lit(lo)) * F.lit(bins / (hi - lo)))
    x = v.withColumn("i0", F.least(F.greatest(i0, F.lit(0)), F.lit(bins - 1)).cast("int"))
    i1 = (F.col("i0") - F.when(F.col("v") < edge(F.col("i0")), 1).otherwise(0)
          + F.when((F.col("v") >= edge(F.col("i0") + 1)) & (F.col("i0") != bins - 1), 1)
          .otherwise(0))
    counts = x.groupBy(i1.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    return out.select(F.lit(col).alias("column"), F.col("bin").cast("int"),
                      edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def top_k_counts(df: DataFrame, key: str, k: int, count_name: str = "n") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key``, ties by value, ranked from 1."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), key).limit(k)
    w = Window.orderBy(F.desc(count_name), key)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", key, count_name)


def top_species_by_rows(meas: DataFrame, k: int = 15) -> DataFrame:
    return top_k_counts(meas, "species_code", k)


def sample_rows(df: DataFrame, n: int = 50000, seed: int = 42,
                out_path: str | None = None, row_key: list | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn uniformly without replacement.

    Each row gets a seeded hash of its identity (``row_key`` Columns, by
    default the whole row) mapped to [0, 1), and the ``n`` smallest keys
    win.  The key does not depend on partitioning, so the same seed and
    input give the same rows on any cluster.  To keep the final ordering
    small, rows are first cut at a key threshold that passes a little more
    than ``n`` rows (raised until it passes at least ``n``), and only those
    are sorted.  Pass a per-row identity such as (file name, row index) as
    ``row_key`` so that repeated rows are drawn independently.
    """
    keys = row_key or [F.col(c) for c in df.columns]
    u = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *keys), 11) / F.lit(2.0 ** 53)
    keyed = df.withColumn("_u", u)
    total = df.count()
    if total > n:
        share = min(1.0, 1.1 * n / total + 64.0 / total)
        while True:
            cand = keyed.where(F.col("_u") < F.lit(share))
            if share >= 1.0 or cand.count() >= n:
                break
            share = min(1.0, share * 2.0)
        keyed = cand
    s = keyed.orderBy("_u", *df.columns).limit(n).drop("_u")
    if out_path:
        s.write.mode("overwrite").option("header", True).option("escape", '"').csv(out_path)
    return s


def fixed4(x) -> str | None:
    """Text with 4 decimals, rounded from the exact binary value (as printf does)."""
    return None if x is None else f"{x:.4f}"


SUMMARY_SCHEMA = ("total_measurements bigint, unique_sites bigint, unique_trees bigint, "
                  "species_count bigint, year_range string, ring_width_range_mm string, "
                  "ring_width_mean_mm string, ring_width_median_mm string, "
                  "top_species map<string,bigint>")


def dataset_summary(meas: DataFrame, top: int = 10, trees_by_site: bool = False) -> DataFrame:
    """One-row summary: counts, ranges, mean and exact median, top species map.

    Trees are counted by ``tree_id`` alone, as the original summary does, so
    equal names at different sites merge; ``trees_by_site`` counts distinct
    (site code, tree id) pairs instead.

    The statistics are one aggregate over the table and a distributed top-k;
    only their single result row reaches the driver, where the numbers are
    written as text (4 decimals rounded from the exact binary value, which
    no JVM format does) and the row is returned as a one-row DataFrame.
    """
    w = F.col("ring_width_mm")
    s = meas.agg(
        F.count(F.lit(1)).alias("total_measurements"),
        F.min("year").alias("y0"), F.max("year").alias("y1"),
        F.min(w).alias("w0"), F.max(w).alias("w1"), F.avg(w).alias("wm"),
        F.median(w).alias("wmed")).collect()[0]
    tree_key = (F.when(F.col("tree_id").isNotNull(),
                       F.to_json(F.struct("site_code", "tree_id"))) if trees_by_site
                else F.col("tree_id"))
    distinct = distinct_counts(meas.withColumn("_tree", tree_key),
                               ["site_code", "_tree", "species_code"])
    distinct["tree_id"] = distinct["_tree"]
    top_rows = top_k_counts(meas, "species_code", top).orderBy("rank").collect()
    years = (f"{s['y0']} - {s['y1']}" if s["y0"] is not None and s["y1"] is not None
             else None)
    widths = (f"{fixed4(s['w0'])} - {fixed4(s['w1'])}" if s["w0"] is not None else None)
    row = (s["total_measurements"], distinct["site_code"], distinct["tree_id"],
           distinct["species_code"], years, widths, fixed4(s["wm"]), fixed4(s["wmed"]),
           {r["species_code"]: r["n"] for r in top_rows})
    return meas.sparkSession.createDataFrame([row], SUMMARY_SCHEMA)


QUALITY_SCHEMA = ("n_rows bigint, sites bigint, trees bigint, sites_missing bigint, "
                  "trees_missing bigint, year_min int, year_max int, year_mean double, "
                  "year_median double, width_min double, width_max double, width_mean double, "
                  "width_median double, n_year_neg bigint, n_year_future bigint, "
                  "n_year_pre1000 bigint, n_width_nonpos bigint, n_width_gt10 bigint")


def quality_profile(meas: DataFrame) -> DataFrame:
    """One-row data-quality profile: coverage, ranges, exact medians, implausible counts.

    Distinct counts run as their own job (see ``distinct_counts``), the
    other statistics as one aggregate; their one-row results are put
    together on the driver.
    """
    y, w = F.col("year"), F.col("ring_width_mm")
    s = meas.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("site_code").isNull()).alias("sites_missing"),
        F.count_if(F.col("tree_id").isNull()).alias("trees_missing"),
        F.min(y).cast("int").alias("year_min"), F.max(y).cast("int").alias("year_max"),
        F.avg(y).alias("year_mean"), F.median(y).cast("double").alias("year_median"),
        F.min(w).alias("width_min"), F.max(w).alias("width_max"),
        F.avg(w).alias("width_mean"), F.median(w).alias("width_median"),
        F.count_if(y < 0).alias("n_year_neg"), F.count_if(y > MAX_YEAR).alias("n_year_future"),
        F.count_if(y < MIN_YEAR).alias("n_year_pre1000"),
        F.count_if(w <= 0).alias("n_width_nonpos"),
        F.count_if(w > MAX_WIDTH_MM).alias("n_width_gt10")).collect()[0].asDict()
    distinct = distinct_counts(meas, ["site_code", "tree_id"])
    s["sites"], s["trees"] = distinct["site_code"], distinct["tree_id"]
    names = [f.split(" ")[0] for f in QUALITY_SCHEMA.split(", ")]
    return meas.sparkSession.createDataFrame([tuple(s[n] for n in names)], QUALITY_SCHEMA)


def approx_width_quantiles(meas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of valid widths per site (rank error about 1/accuracy).

    Each group keeps a bounded quantile sketch instead of all its values.
    """
    v = valid_rows(meas).where(F.col("site_code").isNotNull())
    q = v.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ring_width_mm", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("site_code", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))


def approx_distinct_trees(meas: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct (site, tree) pairs per site and for the whole table.

    One HyperLogLog sketch per site (``2^lg_config_k`` buckets: relative
    standard error about 1.04 / 2^(k/2), 0.4% at the default), built in one
    scan with partial sketches merged across tasks; the whole-table figure
    is the union of the site sketches (Spark reuses the shuffle of partial
    sketches for both outputs, so the table is read once).  Sketches are
    single binary buffers, which keeps the aggregate in generated code.
    The whole-table row carries a NULL site code.
    """
    m = meas.where(F.col("site_code").isNotNull() & F.col("tree_id").isNotNull())
    pair = F.xxhash64("site_code", "tree_id")
    sketches = m.groupBy("site_code").agg(F.hll_sketch_agg(pair, lg_config_k).alias("sk"))
    per_site = sketches.select("site_code", F.hll_sketch_estimate("sk").alias("trees"))
    total = sketches.agg(F.hll_union_agg("sk").alias("sk")).select(
        F.lit(None).cast("string").alias("site_code"),
        F.hll_sketch_estimate("sk").alias("trees"))
    return per_site.unionByName(total)


def write_site_parquet(meas: DataFrame, out_dir: str | None = None,
                       index_path: str | None = None,
                       rows_per_file: int = 1_000_000) -> DataFrame:
    """Measurements as Parquet with one folder per site code, and a per-site index.

    Each site is cut into ``ceil(rows / rows_per_file)`` buckets by a hash
    of the row, and rows are exchanged by (site, bucket) before the
    partitioned write: a small site becomes one file, and a site holding a
    large share of the rows is written by many tasks in files of bounded
    size, instead of every task writing a small file for every site it
    happens to hold.  The bucket counts come from the index, which is
    computed anyway; rows without a site code go to the ``__HIVE_DEFAULT_PARTITION__``
    folder as one more site.  Returns the index.
    """
    index = meas.where(F.col("site_code").isNotNull()).groupBy("site_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("tree_id").alias("trees"),
        F.min("year").cast("int").alias("year_min"), F.max("year").cast("int").alias("year_max"))
    if out_dir:
        index = materialize(index)
        buckets = index.select("site_code", F.greatest(
            F.ceil(F.col("rows") / F.lit(rows_per_file)), F.lit(1)).cast("int").alias("_k"))
        keyed = meas.join(buckets, meas["site_code"].eqNullSafe(buckets["site_code"]), "left") \
            .drop(buckets["site_code"])
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in meas.columns]),
                        F.coalesce(F.col("_k"), F.lit(1)))
        # one range partition per (site, bucket): an explicit count, so the
        # exchange is not merged into fewer, larger partitions
        n_buckets = buckets.agg(F.sum("_k")).collect()[0][0] or 1
        (keyed.withColumn("_bucket", bucket)
         .repartitionByRange(int(n_buckets) + 1, "site_code", "_bucket")
         .drop("_k", "_bucket").write.mode("overwrite").partitionBy("site_code")
         .parquet(out_dir))
    if index_path:
        index.write.mode("overwrite").parquet(index_path)
    return index


def read_site_parquet(spark, in_dir: str, schema=None) -> DataFrame:
    """Read a per-site folder tree back; site codes stay text."""
    reader = spark.read.option("basePath", in_dir)
    if schema is None:
        # Folder names such as 0012 would be read as numbers.
        schema = StructType([StructField(f.name, StringType() if f.name == "site_code" else f.dataType)
                             for f in reader.parquet(in_dir).schema])
    return reader.schema(schema).parquet(in_dir)
