"""Investigation aids built on the reconciliation: fee anomalies, open breaks, risk scores.

These have no single right answer; each states its rule in its docstring. All of
them are grouped aggregates joined back to rows, or MLlib estimators, so they run
distributed at any volume.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.dates import hour_of_time
from tieout.functions.money import WIDE_CENTS, strip_ws
from tieout.operators.best_pairs import take_best_pairs
from tieout.plans.reconcile import Reconciliation
from tieout.session import materialize


def fee_anomaly_scores(r: Reconciliation, min_peers: int = 3) -> DataFrame:
    """Score each fee difference by how unusual its gap is among its peers.

    gap = network total + ledger total (each in its own sign). Peers are the other fee
    differences of the same program and merchant (trimmed text) over all dates; with fewer
    than ``min_peers`` of them, all others of the program. score = |gap - peer mean| / peer
    standard deviation, which counts as a cent at least; without any peer it is 0. Analysts
    read the highest scores first.
    """
    fees = r.fee_differences().withColumns({
        "gap": (F.col("network_total") + F.col("ledger_total")).cast("decimal(19,2)"),
        "merchant_key": strip_ws("merchant"),
    })

    def stats(keys: list[str], prefix: str) -> DataFrame:
        return fees.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"),
            F.avg(F.col("gap").cast("double")).alias(f"{prefix}_mean"),
            F.stddev_pop(F.col("gap").cast("double")).alias(f"{prefix}_sd"))

    scored = (fees.join(stats(["program", "merchant_key"], "m"), ["program", "merchant_key"], "left")
              .join(stats(["program"], "p"), "program", "left"))
    use_merchant = F.coalesce(F.col("m_n") > min_peers, F.lit(False))  # the row itself and its peers
    gap = F.col("gap").cast("double")

    def of_group(name: str) -> F.Column:
        return F.when(use_merchant, F.col(f"m_{name}")).otherwise(F.col(f"p_{name}"))

    # Sums without the row itself follow from those of its group.
    n = of_group("n") - 1
    mean = F.when(n > 0, (of_group("mean") * of_group("n") - gap) / n)
    square = (of_group("n") * (of_group("sd") ** 2 + of_group("mean") ** 2) - gap ** 2) / n
    sd = F.when(n > 0, F.sqrt(F.greatest(square - mean ** 2, F.lit(0.0))))
    score = F.coalesce(F.abs(gap - mean) / F.greatest(sd, F.lit(0.01)), F.lit(0.0))
    return scored.select(
        "business_date", "network_file_name", "network_line_no", "ledger_file_name", "ledger_line_no",
        "program", "merchant", "gap",
        F.when(use_merchant, F.lit("program_merchant")).otherwise(F.lit("program")).alias("peer_group"),
        n.alias("peer_rows"), mean.alias("peer_mean_gap"), sd.alias("peer_stddev_gap"),
        score.alias("score"))


def open_breaks_rollforward(r: Reconciliation) -> DataFrame:
    """Open exceptions carried forward per business date, closed when a later day settles them.

    Items are failed-to-post and overpost source rows (each once). Those of the same card
    (null equals null), amount and time whose totals cancel out are matched one to one, the
    earliest of one report with the earliest of the other. The later of the two settles
    both on its date, so one late posting closes one break. Items of the same date settle
    nothing. For every business date D of the reconciliation and report: open_items and
    open_amount count items dated on or before D and not closed by D; oldest_open_date and
    max_age_days describe the oldest of them.
    """
    ftp = r.failed_to_post().dropDuplicates(["file_name", "line_no"]).select(
        F.lit("failed_to_post").alias("report"), "file_name", "line_no", "business_date", "last_four",
        "amount", "local_time", F.col("network_total").alias("total"), F.col("network_total").alias("_match"))
    ovp = r.overposts().dropDuplicates(["file_name", "line_no"]).select(
        F.lit("overposts").alias("report"), "file_name", "line_no", "business_date", "last_four", "amount",
        "local_time", F.col("ledger_total").alias("total"), (-F.col("ledger_total")).alias("_match"))
    key = ["last_four", "amount", "local_time", "_match"]
    turn = F.row_number().over(Window.partitionBy("report", *key).orderBy("business_date", "file_name", "line_no"))
    items = ftp.unionByName(ovp).withColumn("_turn", turn)
    couple = Window.partitionBy(*key, "_turn")
    settled = F.max("business_date").over(couple)
    dated = items.withColumn("closed_on", F.when(F.min("business_date").over(couple) < settled, settled))
    last_day = r.business_dates().agg(F.max("business_date")).first()[0]
    # Few distinct (report, date, closing date) combinations: aggregate first, then
    # spread each combination over the days it stays open.
    spans = (dated.groupBy("report", "business_date", "closed_on")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_amount")))
    open_until = F.coalesce(F.date_sub("closed_on", 1), F.lit(last_day))
    days = spans.filter(open_until >= F.col("business_date")).select(
        "report", "business_date", "_n", "_amount",
        F.explode(F.sequence("business_date", open_until)).alias("as_of_date"))
    days = days.join(r.business_dates().withColumnRenamed("business_date", "as_of_date"), "as_of_date", "left_semi")
    return days.groupBy("as_of_date", "report").agg(
        F.sum("_n").alias("open_items"), F.sum("_amount").cast(WIDE_CENTS).alias("open_amount"),
        F.min("business_date").alias("oldest_open_date"),
        F.max(F.datediff("as_of_date", "business_date")).alias("max_age_days"))


# What two exceptions can agree on; a suggestion needs LEAST_EVIDENCE of these within MOST_DAYS_APART days.
EVIDENCE = ["total", "amount", "stan", "local_time", "merchant"]
LEAST_EVIDENCE = 3
MOST_DAYS_APART = 3


def suggest_matches(r: Reconciliation) -> DataFrame:
    """Failed-to-post rows paired one to one with overposts of the same card, strongest evidence first.

    Evidence counts the fields that agree: the totals (which cancel out), amount, trace
    number, time and merchant (the 25 characters that the ledger keeps). Ties go to the pair
    with fewer days between its dates, then to the rows that come first.

    Rows meet on each choice of ``LEAST_EVIDENCE`` fields they may agree on, so a card with
    very many exceptions never pairs them all.
    """
    def side(rows: DataFrame, name: str, total: F.Column) -> DataFrame:
        values = {"total": total, "merchant": strip_ws(F.substring("merchant", 1, 25))}
        rows = rows.dropDuplicates(["file_name", "line_no"]).filter("last_four is not null").select(
            "last_four", F.col("file_name").alias(f"{name}_file_name"), F.col("line_no").alias(f"{name}_line_no"),
            F.col("business_date").alias(f"{name}_date"), F.col(f"{name}_total"),
            *[values.get(c, F.col(c)).alias(f"{name}_of_{c}") for c in EVIDENCE])
        choices = [F.when(~F.greatest(*[F.col(f"{name}_of_{c}").isNull() for c in some]),
                          F.struct(F.lit(i).alias("choice"), F.xxhash64(*[F.col(f"{name}_of_{c}") for c in some]).alias("values")))
                   for i, some in enumerate(combinations(EVIDENCE, LEAST_EVIDENCE))]
        return rows.withColumn("on", F.explode(F.array_compact(F.array(*choices)))).select("*", "on.*").drop("on")

    network = side(r.failed_to_post(), "network", F.col("network_total"))
    ledger = side(r.overposts(), "ledger", (-F.col("ledger_total")).cast("decimal(18,2)"))
    agree = {c: F.coalesce(F.col(f"network_of_{c}") == F.col(f"ledger_of_{c}"), F.lit(False)) for c in EVIDENCE}
    evidence = sum((a.cast("int") for a in agree.values()), F.lit(0))
    # A pair that agrees on more meets several times; only its first meeting counts.
    first = F.coalesce(*[F.when(F.least(*[agree[c] for c in some]), F.lit(i))
                         for i, some in enumerate(combinations(EVIDENCE, LEAST_EVIDENCE))])
    days = F.abs(F.datediff("network_date", "ledger_date"))
    ends = [["network_file_name", "network_line_no"], ["ledger_file_name", "ledger_line_no"]]
    pairs = (network.join(ledger, ["last_four", "choice", "values"]).filter((F.col("choice") == first) & (days <= MOST_DAYS_APART))
             .select(*ends[0], *ends[1], "network_date", "ledger_date", "last_four", "network_total", "ledger_total",
                     evidence.alias("evidence"), days.alias("days_apart"), (-evidence).alias("_weakness")))
    return take_best_pairs(pairs, *ends, ["_weakness", "days_apart", *ends[0], *ends[1]]).drop("_weakness")


def exception_risk_model(r: Reconciliation, train_share: float = 0.75) -> DataFrame:
    """Learn which network rows end as exceptions on earlier dates; score the later dates.

    Label: the normalised network row ends in failed-to-post or fee differences.
    Features: program, impact, local hour, log amount, whether a fee was charged, and
    whether the card is known. A logistic regression (MLlib) is fitted on the first
    ``train_share`` of business dates and scores the rest. One row per scored network
    row: its id, the predicted probability, the label, and whether it was held out.
    """
    n = r.network_rows
    hit = (r.failed_to_post().select("file_name", "line_no")
           .unionByName(r.fee_differences().select(F.col("network_file_name").alias("file_name"),
                                                   F.col("network_line_no").alias("line_no")))
           .distinct().withColumn("_hit", F.lit(1.0)))
    rows = n.join(hit, ["file_name", "line_no"], "left").select(
        "business_date", "file_name", "line_no", F.coalesce("program", F.lit("")).alias("program"), "impact",
        F.coalesce(F.col("_hit"), F.lit(0.0)).alias("label"),
        F.coalesce(hour_of_time("local_time"), F.lit(-1)).cast("double").alias("hour"),
        F.log1p(F.abs(F.col("amount").cast("double"))).alias("log_amount"),
        F.when(F.coalesce(F.col("fee"), F.lit(0)) != 0, 1.0).otherwise(0.0).alias("has_fee"),
        F.when(F.col("last_four").isNull(), 1.0).otherwise(0.0).alias("no_card"))
    rows = materialize(rows)
    cutoff = rows.select(F.percentile_approx(F.unix_date("business_date"), train_share).alias("c")).first().c
    is_train = F.unix_date("business_date") <= F.lit(cutoff)
    train = rows.filter(is_train)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["program", "impact"], outputCols=["program_i", "impact_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["program_i", "impact_i"], outputCols=["program_v", "impact_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["program_v", "impact_v", "hour", "log_amount", "has_fee", "no_card"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(rows)
    return scored.select(
        "business_date", "file_name", "line_no", "program",
        vector_to_array("probability")[1].alias("score"), F.col("label").cast("int").alias("label"),
        (~is_train).alias("held_out"))
