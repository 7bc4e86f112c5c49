"""Jobs over ``name score`` lines: landing, means, statistics, ordering and per-name rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.ordering import number_in_order, top_k_per_group
from cellar.session import read_table, stored, work_path
from cellar.sources import records
from cellar.sources.sinks import pair_lines, write_pairs

# DuckDB parse of score lines matching ours: space fields, strict double in field 2.
SCORE_FIELDS_SQL = r"""
WITH split AS (
  SELECT line_id, list_filter(string_split(value, ' '), lambda x: x <> '') AS f FROM score_lines
), parsed AS (
  SELECT line_id, f[1] AS name,
         CASE WHEN regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   OR f[2] IN ('NaN', 'Infinity', '-Infinity')
              THEN TRY_CAST(f[2] AS DOUBLE) END AS score
  FROM split WHERE len(f) >= 2
), sc AS (SELECT * FROM parsed WHERE score IS NOT NULL)
"""


def score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_lines")


def ingest_score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every score line, and return the typed table of the well-formed ones as it was stored."""
    path = work_path(spark, "scores")
    return land_scores(score_lines(spark, tables_dir), f"{path}/table", f"{path}/quarantine")


INGEST_SCORE_LINES_SQL = SCORE_FIELDS_SQL + "SELECT line_id, name, score FROM sc"


def land_scores(score_lines_df: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write the typed score table and the malformed lines with their reason to new folders; returns the table."""
    parsed = records.parse_scores(score_lines_df)
    records.rejected(parsed, ["line_id", "value"]).write.parquet(quarantine_path)
    records.accepted(parsed).select("line_id", "name", "score").write.parquet(table_path)
    return score_lines_df.sparkSession.read.parquet(table_path)


def mean_by_name(scores: DataFrame) -> DataFrame:
    return scores.groupBy("name").agg(F.avg("score").alias("mean"))


def mean_score_by_name(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Arithmetic mean of all scores per name (NaN when any score is NaN).

    Also written to ``<out>/text``, and malformed lines to ``<out>/malformed``.
    """
    out = out or work_path(spark, "mean-scores")
    return run_mean_score_by_name(score_lines(spark, tables_dir), f"{out}/text", f"{out}/malformed")


MEAN_SCORE_BY_NAME_SQL = SCORE_FIELDS_SQL + "SELECT name, avg(score) AS mean FROM sc GROUP BY name"


def run_mean_score_by_name(score_lines_df: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Batch job: write ``name<TAB>mean`` lines, quarantine malformed lines, and return the means."""
    parsed = records.parse_scores(score_lines_df)
    records.rejected(parsed, ["line_id", "value"]).write.parquet(quarantine_path)
    means = stored(mean_by_name(records.accepted(parsed)), "mean-scores")
    write_pairs(means, ["name"], "mean", out_path)
    return means


def score_sort(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every score record with its 1-based position in ascending score order (ties by name, NaN last).

    Also written to ``<out>/text``, and malformed lines to ``<out>/malformed``.
    """
    out = out or work_path(spark, "sorted-scores")
    return run_score_sort(score_lines(spark, tables_dir), f"{out}/text", f"{out}/malformed")


SCORE_SORT_SQL = SCORE_FIELDS_SQL + """
SELECT row_number() OVER (ORDER BY score ASC, name ASC)::BIGINT AS position, name, score FROM sc
"""


def run_score_sort(score_lines_df: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Batch job: write ``name<TAB>score`` text whose part files, read in name order, are in order.

    Malformed lines go to quarantine with their reason. Returns the numbered records.
    """
    parsed = records.parse_scores(score_lines_df)
    records.rejected(parsed, ["line_id", "value"]).write.parquet(quarantine_path)
    # The line id lets the sort split a score and name that many lines share.
    numbered = number_in_order(records.accepted(parsed).select("line_id", "name", "score"), ["score", "name", "line_id"])
    pair_lines(numbered, ["name"], "score").write.text(out_path)
    return numbered.select("position", "name", "score")


def score_stats_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: scores, NaN scores, and min/max/mean/sample stddev of the non-NaN scores."""
    sc = records.scores(score_lines(spark, tables_dir)).select("name", "score")
    real = F.when(~F.isnan("score"), F.col("score"))
    return sc.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.isnan("score")).alias("nan_count"),
        F.min(real).alias("min"),
        F.max(real).alias("max"),
        F.avg(real).alias("mean"),
        F.stddev_samp(real).alias("stddev"),
    )


SCORE_STATS_BY_NAME_SQL = SCORE_FIELDS_SQL + """, r AS (SELECT name, score, CASE WHEN NOT isnan(score) THEN score END AS v FROM sc)
SELECT name, count(*)::BIGINT AS n, count(*) FILTER (WHERE isnan(score))::BIGINT AS nan_count,
       min(v) AS min, max(v) AS max, avg(v) AS mean,
       CASE WHEN count(v) >= 2 AND max(abs(v)) < 'Infinity'::DOUBLE THEN stddev_samp(v)
            WHEN count(v) >= 2 THEN 'NaN'::DOUBLE END AS stddev
FROM r GROUP BY name
"""


def top_scores_per_name(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest non-NaN score records of each name, ties by line id."""
    sc = records.scores(score_lines(spark, tables_dir)).select("line_id", "name", "score")
    real = sc.where(~F.isnan("score"))
    ranked = top_k_per_group(real, ["name"], [F.col("score").desc(), F.col("line_id").asc()], k)
    return ranked.select("name", "rank", "score", "line_id")


TOP_SCORES_PER_NAME_SQL = SCORE_FIELDS_SQL + """, r AS (
  SELECT name, row_number() OVER (PARTITION BY name ORDER BY score DESC, line_id ASC)::INTEGER AS rank, score, line_id
  FROM sc WHERE NOT isnan(score)
)
SELECT * FROM r WHERE rank <= 3
"""


def score_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate p50 and p90 of the non-NaN scores per name.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose size depends on
    ``accuracy`` (rank error 1/accuracy), not on the group's size, and merges partial summaries
    across map tasks.
    """
    sc = records.scores(score_lines(spark, tables_dir)).select("name", "score")
    real = sc.where(~F.isnan("score"))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return real.groupBy("name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )
