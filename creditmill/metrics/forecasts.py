"""What observed transitions imply for the future of the book.

The feed is reduced to move counts per segment first. What is left of a segment is one small matrix in one
row, so the chains are solved by column expressions, all segments at once and without a loop of jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import literal_at
from creditmill.functions.money import exposure, ratio, total
from creditmill.functions.status import (
    KNOWN_STAGES,
    OPEN_STAGES,
    Stage,
    bucket_label,
    stage_label,
    stage_of,
)
from creditmill.operators.joins import join_null_safe
from creditmill.operators.snapshots import (
    next_month_value,
    last_month,
    loan_attributes,
    loan_histories,
    monthly_transitions,
    next_month_in_stages,
)

LOSS_HORIZON_MONTHS = 12


def _map_stages(stages: Sequence[Stage], entry: Callable[..., Column]) -> Column:
    return F.transform(F.lit(list(stages)), entry)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda so_far, number: so_far + number)


def _transition_matrix() -> Column:
    """Aggregate: `moves` per `stage` and `next_stage` as rows and columns, both in the order of `KNOWN`."""
    counts = F.map_from_entries(
        F.collect_list(F.struct(F.array("stage", "next_stage"), "moves"))
    )
    return _map_stages(
        KNOWN_STAGES,
        lambda origin: _map_stages(
            KNOWN_STAGES, lambda to: F.zeroifnull(counts[F.array(origin, to)]) * 1.0
        ),
    )


def _roll_balances_forward(balances: Column, shares: Column) -> Column:
    """The balance of each stage one month later."""
    return _map_stages(
        KNOWN_STAGES,
        lambda _, to: _array_sum(
            F.zip_with(balances, shares, lambda balance, row: balance * row[to])
        ),
    )


def bucket_balance_forecast(
    snapshots: DataFrame, months: int = 36, segment: str = "addr_state"
) -> DataFrame:
    """The latest open balances of each segment, rolled forward with its own monthly transition rates.

    Closed stages, and stages that no loan was seen to leave or stay in, keep what they hold.
    """
    is_open = F.col("stage").isin(*OPEN_STAGES)
    is_latest = F.col("is_latest")
    counts = (
        loan_histories(snapshots)
        .filter(F.col("stage") != Stage.UNKNOWN)
        .withColumn("next_stage", next_month_value("stage"))
        .withColumn("is_latest", F.col("month") == last_month(snapshots))
        .groupBy(segment, "stage", "next_stage")
        .agg(
            F.count_if(is_open).alias("moves"),
            F.bool_or(is_latest).alias("is_latest"),
            total("balance", is_open & is_latest).alias("balance"),
        )
    )
    chains = counts.groupBy(segment).agg(
        _transition_matrix().alias("moves"),
        F.array(
            *[total("balance", F.col("stage") == stage) for stage in KNOWN_STAGES]
        ).alias("start"),
        F.bool_or(is_latest).alias("is_latest"),
    )
    shares = F.transform(
        "moves",
        lambda row, origin: F.transform(
            row,
            lambda moves, to: F.coalesce(
                ratio(moves, _array_sum(row)), (origin == to).cast("double")
            ),
        ),
    )
    path = F.aggregate(
        F.array_repeat(F.lit(0), months),
        F.array("start").cast("array<array<double>>"),
        lambda so_far, _: F.array_append(
            so_far, _roll_balances_forward(F.element_at(so_far, -1), F.col("shares"))
        ),
    )
    return (
        chains.filter(is_latest)
        .withColumn("shares", shares)
        .select(segment, F.posexplode(path).alias("months_ahead", "balances"))
        .select(
            segment,
            "months_ahead",
            F.posexplode("balances").alias("position", "balance"),
        )
        .select(
            segment,
            "months_ahead",
            literal_at([stage.label for stage in KNOWN_STAGES], "position").alias(
                "stage"
            ),
            "balance",
        )
    )


def _eliminate_stage(matrix: str, stage: Stage) -> Column:
    """The matrix with all moves into `stage` sent on to where loans go when they finally leave it.

    Loans in a stage with no way out never charge off, so they are counted with the repaid ones.
    """
    through = KNOWN_STAGES.index(stage)
    dead_end = KNOWN_STAGES.index(Stage.PAID_OFF)
    exits = F.transform(
        F.col(matrix)[through],
        lambda moves, to: F.when(to == through, 0.0).otherwise(moves),
    )

    def onward_share(to: Column) -> Column:
        return F.coalesce(
            ratio(exits[to], _array_sum(exits)), (to == dead_end).cast("double")
        )

    return F.transform(
        matrix,
        lambda row: F.transform(
            row,
            lambda moves, to: F.when(to == through, 0.0).otherwise(
                moves + row[through] * onward_share(to)
            ),
        ),
    )


def lifetime_charge_off_probability(
    loans: DataFrame, snapshots: DataFrame, segment: str = "sub_grade"
) -> DataFrame:
    """The chance that a loan in each open stage is ever charged off, if its segment keeps moving as it did.

    Once every open stage has been bypassed, all moves end in a closed one. That is exact, needs no
    convergence, and also holds where stages form a loop that loans never leave.
    """
    chains = (
        monthly_transitions(snapshots)
        .filter(
            F.col("stage").isin(*OPEN_STAGES) & (F.col("next_stage") != Stage.UNKNOWN)
        )
        .select("id", "stage", "next_stage")
        .join(loan_attributes(loans, segment), "id", "left")
        .groupBy(segment, "stage", "next_stage")
        .agg(F.count("*").alias("moves"))
        .groupBy(segment)
        .agg(_transition_matrix().alias("observed"))
        .withColumn("endings", F.col("observed"))
    )
    for stage in OPEN_STAGES:
        chains = chains.withColumn("endings", _eliminate_stage("endings", stage))
    rows = F.arrays_zip(F.lit(list(KNOWN_STAGES)).alias("stage"), "observed", "endings")
    charge_offs = F.col("endings")[KNOWN_STAGES.index(Stage.CHARGED_OFF)]
    return (
        chains.select(segment, F.inline(rows))
        .select(
            segment,
            stage_label("stage").alias("stage"),
            _array_sum(F.col("observed")).cast("bigint").alias("moves"),
            ratio(charge_offs, _array_sum(F.col("endings"))).alias("charge_off_chance"),
        )
        .filter(F.col("moves") > 0)
    )


def expected_loss(
    loans: DataFrame, snapshots: DataFrame, horizon: int = LOSS_HORIZON_MONTHS
) -> DataFrame:
    """Open balance times the chance of charge-off within `horizon` months times the share then lost.

    Chances are observed per grade and bucket, on snapshots old enough to have had the whole horizon.
    """
    charged_off = F.col("stage") == Stage.CHARGED_OFF
    is_open = F.col("stage").isin(*OPEN_STAGES)
    observed = (
        loan_histories(snapshots)
        .withColumn("next_charge_off", next_month_in_stages(Stage.CHARGED_OFF))
        .filter(is_open & (F.col("month") + horizon <= last_month(snapshots)))
        .join(loan_attributes(loans, "grade"), "id")
        .groupBy("grade", "stage")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("next_charge_off") <= F.col("month") + horizon).alias(
                "charge_offs"
            ),
        )
    )
    same_grade = Window.partitionBy("grade")
    standing = (
        loan_attributes(
            loans,
            "grade",
            "out_prncp",
            "recoveries",
            stage_of().alias("stage"),
            exposure().alias("exposure"),
        )
        .groupBy("grade", "stage")
        .agg(
            total("out_prncp").alias("open_balance"),
            total("recoveries", charged_off).alias("recovered"),
            total("exposure", charged_off).alias("lost"),
        )
        .withColumn(
            "loss_share",
            1
            - ratio(
                F.sum("recovered").over(same_grade), F.sum("lost").over(same_grade)
            ),
        )
        .filter(is_open)
    )
    chance = ratio("charge_offs", "observations")
    return join_null_safe(standing, observed, ["grade", "stage"], "left").select(
        "grade",
        bucket_label("stage").alias("delinquency_bucket"),
        "open_balance",
        F.zeroifnull("observations").alias("observations"),
        chance.alias("charge_off_chance"),
        "loss_share",
        (F.col("open_balance") * chance * F.col("loss_share")).alias("expected_loss"),
    )
