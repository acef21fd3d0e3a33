"""Flag flows unlike normal traffic, to catch attacks that no training set holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators import clean as C
from flowlab.operators import labels as L
from flowlab.operators.novelty import NoveltyModel, upper_bound
from flowlab.operators.ordering import seeded_select
from flowlab.operators.sampling import SEED
from flowlab.session import checkpoint_root, scratch_dir
from flowlab.sources.tables import read_table


def detect_novel_attacks(spark: SparkSession, tables_dir: str, out_dir: str | None = None, share: float = 0.05) -> DataFrame:
    """Rows and flagged rows per label, among the flows that the model did not learn from.

    A fifth of the benign flows is held out; the others alone give the model and a threshold that at
    most ``share`` of them exceed. The model, the threshold and every flow's score are written.
    """
    checkpoint_root(spark)
    flows = read_table(spark, tables_dir, "flow_records")
    measures = C.measure_columns(flows)
    clean = C.clean_rows(flows).withColumn("benign", F.col("label") == L.BENIGN).checkpoint(eager=True)
    quota = clean.where("benign").groupBy("benign").agg(F.floor(F.count(F.lit(1)) / 5).alias("quota"))
    marked = seeded_select(clean, ["benign"], ["capture_file", *measures], SEED, "novelty", quota, out="held_out")
    marked = marked.withColumn("fitted", F.col("benign") & ~F.col("held_out")).checkpoint(eager=True)
    out = out_dir or scratch_dir(spark, "novel-attacks")
    model = NoveltyModel.fit(marked.where("fitted"), measures)
    model.save(spark, f"{out}/model")
    model.transform(marked, ["capture_file", "label", "fitted"]).write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    threshold = upper_bound(scores.where("fitted"), share)
    spark.createDataFrame([(threshold, share)], "threshold double, share double").coalesce(1) \
        .write.mode("overwrite").parquet(f"{out}/threshold")
    flagged = F.count_if(F.col("anomaly_score") > F.lit(threshold))
    return scores.where("not fitted").groupBy("label").agg(F.count(F.lit(1)).alias("rows"), flagged.alias("flagged"))
