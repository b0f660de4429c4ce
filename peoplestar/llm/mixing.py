"""Rates at which to take documents, so that the mix has given token shares by domain."""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .work import stored

#: Token shares of the mix by language.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _words(text_col: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+")


def train_domain_classifier(labelled: DataFrame, domain_col: str, rows: int = 1000, text_col: str = "text") -> PipelineModel:
    """Fit naive Bayes on hashed words of at most ``rows`` different texts of each domain, taken by a hash of the text.

    Only hashes are ranked; then the chosen texts are fetched.
    """
    known = (labelled.where(F.col(domain_col).isNotNull() & (F.length(text_col) > 0))
             .select(F.col(domain_col).cast("string").alias("domain"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("_order")))
    order = Window.partitionBy("domain").orderBy("_order")
    chosen = (known.select("domain", "_order").distinct().withColumn("_at", F.row_number().over(order))
              .where(F.col("_at") <= rows).drop("_at"))
    sample = (known.join(F.broadcast(chosen), ["domain", "_order"]).dropDuplicates(["domain", "_order"])
              .select("domain", _words("text").alias("_words")))
    steps = [StringIndexer(inputCol="domain", outputCol="_domain", stringOrderType="alphabetAsc"),
             HashingTF(inputCol="_words", outputCol="_features", numFeatures=1 << 13),
             NaiveBayes(featuresCol="_features", labelCol="_domain", probabilityCol="_posterior")]
    return Pipeline(stages=steps).fit(sample)


def domain_posteriors(docs: DataFrame, classifier: PipelineModel, text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """Add ``_tokens`` (words of the text) and ``_posterior`` (domain probabilities), and name the domains."""
    index, *scorers = classifier.stages
    scored = docs.withColumn("_words", _words(text_col))
    for step in scorers:
        scored = step.transform(scored)
    empty = F.length(F.trim(F.coalesce(F.col(text_col), F.lit("")))) == 0
    return (scored.withColumn("_tokens", F.when(empty, 0).otherwise(F.size("_words")).cast("double"))
            .withColumn("_posterior", vector_to_array("_posterior"))
            .drop("_words", "_features", "rawPrediction", "prediction")), list(index.labels)


def _pushed(pushes: list[list[float]]) -> Column:
    """The rate after all steps; as a fold over them, it stays a small expression however many there are."""
    def step(rate: Column, push: Column) -> Column:
        change = sum(F.col("_posterior")[i] * push[i] for i in range(len(pushes[0])))
        return F.greatest(F.lit(0.0), rate - change)

    return F.aggregate(F.lit(pushes), F.lit(1.0), step)


def fit_rates(docs: DataFrame, domains: list[str], targets: dict[str, float],
              tolerance: float = 0.002) -> tuple[Column, dict[str, float]]:
    """Nonnegative rates whose expected token totals by domain meet the targets.

    Minimises, by projected gradient, the squared differences between the mix's
    token shares and the targets, each over the domain's share in ``docs``. A step
    changes a document's rate by its posteriors times the remaining differences and
    raises it to 0 if it is below, so a rate is a function of the posteriors and the
    differences so far: no rates are stored between steps, and a step sends one sum
    per domain to the driver. The whole mix has as many tokens as ``docs``. Domains
    without tokens or targets get no share; the rest is scaled to one.

    Steps go on until every share is within ``tolerance`` of its target. Only where no
    rates can meet the targets, as no text is clearly of some domain, do they end when the
    shares stand still, with a warning that names the shares reached.

    Returns the rate as a column expression and the shares reached.
    """
    def totals(rate: Column) -> list[float]:
        row = docs.agg(F.sum("_tokens"), *[F.sum(rate * F.col("_tokens") * F.col("_posterior")[i]) for i in range(len(domains))]).first()
        return [x or 0.0 for x in row]

    rate = F.lit(1.0)
    tokens, *sums = totals(rate)
    own = [s / tokens if tokens else 0.0 for s in sums]
    missing = [d for d, target in targets.items() if target > 0 and d not in {d for d, share in zip(domains, own, strict=True) if share > 0}]
    if missing:
        warnings.warn(f"no texts of {', '.join(missing)}; the other targets are scaled up", stacklevel=2)
    wanted = [targets.get(d, 0.0) if share > 0 else 0.0 for d, share in zip(domains, own, strict=True)]
    if not sum(wanted):
        return rate, dict(zip(domains, own, strict=True))
    wanted = [w / sum(wanted) for w in wanted]
    reached, pushes = own, []
    while max(abs(a - b) for a, b in zip(reached, wanted, strict=True)) >= tolerance:
        pushes.append([(r - w) / o if o > 0 else 0.0 for r, w, o in zip(reached, wanted, own, strict=True)])
        rate = _pushed(pushes)
        before, reached = reached, [s / tokens for s in totals(rate)[1:]]
        if max(abs(a - b) for a, b in zip(reached, before, strict=True)) < tolerance / 1000:
            warnings.warn(f"the mix misses its targets; shares reached: {dict(zip(domains, reached, strict=True))}", stacklevel=2)
            break
    return rate, dict(zip(domains, reached, strict=True))


def mixing_rates(docs: DataFrame, labelled: DataFrame, domain_col: str, targets: dict[str, float],
                 text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``rate``, the number of times each document is to be taken on average, and ``domains``.

    ``domains`` maps each domain to the document's posterior. Texts are classified
    once; fitting works on the stored posteriors. Null or empty texts have no tokens
    and a rate by the priors. Without labelled texts every rate is 1 and ``domains``
    empty. Columns of those names are replaced. ``keep_text=False`` leaves out the texts,
    which then need not be stored.
    """
    docs = docs.drop("rate", "domains")
    if labelled.where(F.col(domain_col).isNotNull() & (F.length(text_col) > 0)).isEmpty():
        return docs.withColumn("rate", F.lit(1.0)).withColumn("domains", F.expr("cast(map() as map<string, double>)"))
    scored, domains = domain_posteriors(docs, train_domain_classifier(labelled, domain_col, text_col=text_col), text_col)
    scored = stored(scored if keep_text else scored.drop(text_col), "mixing")
    rate, _ = fit_rates(scored, domains, targets)
    named = F.map_from_arrays(F.array(*[F.lit(d) for d in domains]), F.col("_posterior"))
    return scored.withColumn("rate", rate).withColumn("domains", named).drop("_tokens", "_posterior")


def take_by_rate(rated: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Repeat or leave out documents by their rate: its whole part, and once more by a hash of the id."""
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(F.col("rate") + draw).cast("int")
    return rated.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy", "rate", "domains")


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that bring all documents to the target shares of languages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rated = mixing_rates(docs.select("doc_id", "text"), docs.select("text", "lang"), "lang", LANGUAGE_TARGETS,
                         keep_text=False)
    return rated.select("doc_id", "domains", "rate")
