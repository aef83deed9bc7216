"""Match outcome probabilities from pre-match ratings, trained on earlier matches only."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Outcome labels in the order of the probability vector: home win, draw, away win.
OUTCOMES = ("H", "D", "A")


def time_cutoff(matches: DataFrame, share: float = 0.75) -> F.Column:
    """The smallest match date with at least ``share`` of all matches strictly before it (a scalar subquery).

    Matches are first counted per date, so the running total runs over distinct dates only.
    """
    per_day = matches.groupBy("match_date").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    ranked = per_day.select("match_date", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("prior"), total.alias("total"))
    return ranked.where(F.col("prior") >= F.col("total") * share).select(F.min("match_date")).scalar()


def features(prematch: DataFrame) -> DataFrame:
    """Pre-match features: rating difference in hundreds of points (0 when a rating is missing) and,
    when form columns are present, the difference in points per match over recent matches."""
    both = F.col("home_elo").isNotNull() & F.col("away_elo").isNotNull()
    out = prematch.withColumn("elo_diff", F.when(both, (F.col("home_elo") - F.col("away_elo")) / 100.0).otherwise(0.0))
    if "home_form_ppm" in prematch.columns:
        out = out.withColumn("form_diff", F.coalesce(F.col("home_form_ppm"), F.lit(0.0)) - F.coalesce(F.col("away_form_ppm"), F.lit(0.0)))
    else:
        out = out.withColumn("form_diff", F.lit(0.0))
    return out


# Regularisation strengths tried; the largest leaves only the intercepts, i.e. the training
# outcome frequencies.
REG_GRID = (0.05, 0.2, 0.5, 2.0, 1000.0)
FEATURES = ["elo_diff", "form_diff"]


def _log_loss(scored: DataFrame) -> float:
    p = vector_to_array(F.col("probability"))
    picked = F.element_at(p, F.col("label").cast("int") + 1)
    return scored.select(F.avg(-F.log(F.greatest(picked, F.lit(1e-15))))).first()[0]


def _fit(train: DataFrame, reg: float):
    return LogisticRegression(family="multinomial", regParam=reg, maxIter=100, labelCol="label",
                              featuresCol="features").fit(train)


def match_outcome_model(matches: DataFrame, prematch: DataFrame, share: float = 0.75,
                        reg_grid: tuple[float, ...] = REG_GRID) -> DataFrame:
    """Home, draw and away probabilities for matches on or after the time cutoff.

    ``matches`` has the match key and ``ft_result``; ``prematch`` the ratings in force the day
    before each match and, optionally, recent form (``home_form_ppm``, ``away_form_ppm``). A
    multinomial logistic regression on the rating and form differences is fitted on matches
    before the cutoff (distributed training). Its strength of regularisation is chosen
    on the last quarter of the training period, fitted on the earlier three quarters, so the
    choice never looks at the scored matches; the strongest candidate is the frequency model.
    """
    keys = ["league_key", "match_date", "home_club_id", "away_club_id"]
    label = F.array_position(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("ft_result")) - 1
    data = features(matches.select(*keys, "ft_result").join(prematch, keys, "left")).withColumn("label", label.cast("double"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data).persist()
    cutoff = time_cutoff(matches, share)
    train = assembled.where((F.col("match_date") < cutoff) & (F.col("label") >= 0)).persist()
    inner_cut = time_cutoff(train, share)
    early = train.where(F.col("match_date") < inner_cut)
    late = train.where(F.col("match_date") >= inner_cut)
    best = min(reg_grid, key=lambda reg: _log_loss(_fit(early, reg).transform(late)))
    model = _fit(train, best)
    p = vector_to_array(F.col("probability"))
    scored = model.transform(assembled.where(F.col("match_date") >= cutoff))
    cols = [p[i] if i < model.numClasses else F.lit(0.0) for i in range(3)]
    return scored.select(*keys, cols[0].alias("p_home"), cols[1].alias("p_draw"), cols[2].alias("p_away"))
