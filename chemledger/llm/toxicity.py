"""Toxicity with a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector per term; the
product of two vectors is the weight of the pair. So it can tell an insult next
to a group from either alone, which a sum of term weights cannot.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, RegexTokenizer, UnivariateFeatureSelector, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemledger.llm.staging import small_side, staged

#: Buckets that terms are hashed into.
TERMS = 1 << 16


class ToxicityModel:
    """A fitted pipeline, or one score for all texts where there was only one label to learn."""

    def __init__(self, pipeline: PipelineModel | None, constant: float = 0.0):
        self.pipeline = pipeline
        self.constant = constant


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, chance_terms: float = 0.01, seed: int = 3
) -> ToxicityModel:
    """Learn from the texts of ``documents`` and ``toxic`` (0 or 1) of ``labels``, by ``doc_id``.

    About ``sample_rows`` labels are used, chosen by a hash of the id; rows with
    a null in either column are left out. All hashed terms enter the machine
    that depend on the label by a chi-squared test, over all texts or over those
    that hold a term found that way: a word may tell something only next to
    another. About ``chance_terms`` of them, a share, depend on it by chance.
    Where no term tells anything, every text gets the share of toxic ones.
    """
    usable = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = sample_rows / max(1, usable.count())
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * share))
    chosen = small_side(staged(usable, "toxicity-labels"))
    rows = staged(
        documents.join(chosen, "doc_id").select(
            F.coalesce("text", F.lit("")).alias("_text"), F.col("toxic").cast("double").alias("label")
        ).repartition(16),
        "toxicity-sample",
    )
    known = [r[0] for r in rows.select("label").distinct().collect()]
    if len(known) < 2:
        return ToxicityModel(None, *known)
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+")
    terms = HashingTF(inputCol="_words", outputCol="_terms", numFeatures=TERMS, binary=True)
    telling = UnivariateFeatureSelector(
        featuresCol="_terms", labelCol="label", outputCol="_telling", selectionMode="fdr"
    ).setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(chance_terms)
    machine = FMClassifier(
        featuresCol="_telling", labelCol="label", factorSize=4, stepSize=0.1, maxIter=100, regParam=0.001, seed=seed
    )
    hashed = staged(terms.transform(words.transform(rows)).select("_terms", "label"), "toxicity-terms")
    alone = telling.fit(hashed)
    if not alone.selectedFeatures:
        return ToxicityModel(None, hashed.agg(F.avg("label")).first()[0])
    beside = alone.transform(hashed).where(F.exists(vector_to_array("_telling"), lambda held: held > 0))
    chosen_terms = sorted({*alone.selectedFeatures, *telling.fit(beside.select("_terms", "label")).selectedFeatures})
    slicer = VectorSlicer(inputCol="_terms", outputCol="_telling", indices=chosen_terms)
    narrow = staged(slicer.transform(hashed).select("_telling", "label"), "toxicity-telling-terms")
    return ToxicityModel(PipelineModel([words, terms, slicer, machine.fit(narrow)]))


def score_toxicity(model: ToxicityModel, documents: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, higher for likelier toxic) to documents.

    A null or empty text has no terms and gets the score of a text of which
    nothing is known.
    """
    kept = F.struct(*[c for c in documents.columns if c != "score"]).alias("_row")
    if model.pipeline is None:
        return documents.select(kept, F.lit(model.constant).alias("score")).select("_row.*", "score")
    # Only the text is beside the row, so its columns cannot clash with those of the pipeline.
    scored = model.pipeline.transform(documents.select(kept, F.coalesce("text", F.lit("")).alias("_text")))
    return scored.select("_row.*", vector_to_array("probability")[1].alias("score"))
