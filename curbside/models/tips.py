"""Additional tip models: zero-tip classification and the effects of zone and hour on tip percentage."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, lit, struct, when

from curbside.functions.numeric import amount_per
from curbside.models.encoding import Encoding
from curbside.models.features import TIP_PCT_RANGE
from curbside.models.sparse_solver import solve_conjugate_gradient
from curbside.models.tasks import TIP_TASK, held_out_rows, train_rows
from curbside.operators.scopes import REPORTING_YEAR, Period, filter_trips
from curbside.sources.scratch import materialize

# Maps each factor in the tip effects model to the column that holds its level.
FACTORS = {
    "pickup_zone": "pu_location_id",
    "dropoff_zone": "do_location_id",
    "hour": "pickup_hour",
}


def zero_tip_probabilities(training_set: DataFrame) -> DataFrame:
    """Predict the probability of a zero tip for each test trip in a materialized tip training set.

    Uses logistic regression. Light regularisation keeps coefficients finite when a borough has only one class.
    """
    labelled_df = training_set.withColumn("is_zero_tip", col("tip_pct") == 0)
    labelled_df = labelled_df.withColumn("label", col("is_zero_tip").cast("double"))
    zero_tip_rate = train_rows(labelled_df).agg(avg("label")).first()[0]
    if zero_tip_rate in (None, 0.0, 1.0):
        scored_df = held_out_rows(labelled_df).filter(lit(zero_tip_rate is not None))
        probability = lit(zero_tip_rate).cast("double")
    else:
        encoding = Encoding.learn(train_rows(labelled_df), TIP_TASK)
        encoded_df = labelled_df.withColumn(
            "features", array_to_vector(encoding.values())
        )
        model = LogisticRegression(regParam=1e-3).fit(train_rows(encoded_df))
        scored_df = model.transform(held_out_rows(encoded_df))
        probability = vector_to_array(col("probability"))[1]
    return scored_df.select(
        "trip_id",
        "pu_borough",
        "is_zero_tip",
        probability.alias("zero_tip_probability"),
    )


def tip_effects(
    fact: DataFrame, period: Period = REPORTING_YEAR, penalty: float = 1.0
) -> DataFrame:
    """Return the mean card tip percentage by pickup zone, dropoff zone and hour, raw and adjusted for the other two.

    Fits a ridge regression with L2 strength `penalty`, modelling the tip as the overall mean plus one effect
    per factor. The normal-equation matrix needs only the co-occurrence counts of factor levels,
    so the trips are scanned once and the system is solved on the aggregates.
    """
    tip_aggregates = materialize(
        filter_trips(fact, period, card_only=True)
        .filter(col("tip_pct").between(*TIP_PCT_RANGE))
        .groupBy(
            *(
                col(column).cast("bigint").alias(factor)
                for factor, column in FACTORS.items()
            )
        )
        .agg(count("*").alias("trips"), F.sum("tip_pct").alias("tip_pct_total")),
        "tip-cells",
    )
    mean_tip = amount_per(F.sum("tip_pct_total"), F.sum("trips"))
    global_mean = lit(tip_aggregates.agg(mean_tip).first()[0]).cast("double")
    terms = array(
        *(
            struct(lit(factor).alias("factor"), col(factor).alias("level"))
            for factor in FACTORS
        )
    )
    by_term = tip_aggregates.withColumn("term", explode(terms))

    ridge = when(col("term") == col("other_term"), penalty).otherwise(0.0)
    term_pairs = by_term.withColumn("other_term", explode(terms)).groupBy(
        "term", "other_term"
    )
    matrix = materialize(
        term_pairs.agg((F.sum("trips") + ridge).alias("entry")), "tip-equations"
    )
    equations = by_term.groupBy("term").agg(
        F.sum("trips").alias("trips"),
        mean_tip.alias("raw_tip_pct"),
        (F.sum("trips") + penalty).alias("diagonal"),
        ((mean_tip - global_mean) * F.sum("trips")).alias("residual"),
    )
    effects = solve_conjugate_gradient(matrix, equations)
    return effects.select(
        "term.*",
        "trips",
        "raw_tip_pct",
        (global_mean + col("x")).alias("adjusted_tip_pct"),
    )
