"""What was known about a card just before each of its transactions.

Features taken over the whole table let a row see its own future. Here every row is
described only by the card's earlier rows, in the order (TransactionDT, TransactionID).

Rows are dealt by card and hour, never by card alone, so a card with a large share of the
table is many small groups. Each group runs its own totals; what came before the group is
carried in from a table with one row per card and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions import flag

HOUR = 3_600


def _hour_totals(rows: DataFrame) -> DataFrame:
    """Per card and hour: count, mean, squared deviations and least amount of all earlier hours.

    Sums are taken as distances from the card's first amount. It belongs to every history,
    so the squared deviations never come out as the difference of two much larger numbers.
    """
    amount = F.col("TransactionAmt")
    hours = rows.groupBy("card1", "__hour").agg(
        F.count(amount).alias("n"),
        F.avg(amount).alias("mean"),
        (F.var_pop(amount) * F.count(amount)).alias("squares"),
        F.min(amount).alias("least"),
        F.min_by(amount, F.struct("TransactionDT", "TransactionID")).alias("first"),
    )
    in_order = Window.partitionBy("card1").orderBy("__hour")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    shift = F.col("mean") - F.col("origin")
    shifted = hours.withColumn("origin", F.first("first", ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ))
    totals = shifted.select(
        "card1",
        "__hour",
        "origin",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__n"),
        F.sum(F.col("n") * shift).over(earlier).alias("distance"),
        F.sum(F.col("squares") + F.col("n") * shift * shift).over(earlier).alias("square_distance"),
        F.min("least").over(earlier).alias("__least"),
    )
    moved = F.col("distance") / F.col("__n")
    known = F.col("__n") > 0
    return totals.select(
        "card1",
        "__hour",
        "__n",
        F.when(known, F.col("origin") + moved).alias("__mean"),
        F.when(
            known, F.greatest(F.col("square_distance") - F.col("distance") * moved, F.lit(0.0))
        ).alias("__squares"),
        "__least",
    )


def card_history_features(tx: DataFrame, k: float = 3.0) -> DataFrame:
    """Per transaction: the card's earlier count, mean amount, amount limit and last hour's count.

    The limit is the mean plus `k` sample deviations of the earlier amounts (deviation 0 for
    a single one); mean and limit are null for a card's first row, and its flag is 0.
    """
    rows = tx.select("TransactionID", "card1", "TransactionDT", "TransactionAmt").withColumn(
        "__hour", F.floor(F.col("TransactionDT") / HOUR).cast("long")
    )
    # Each row also visits the next hour, whose rows may look back at it.
    visits = rows.select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("__visitor")
    ).withColumn("__hour", F.col("__hour") + F.col("__visitor").cast("long"))
    group = Window.partitionBy("card1", "__hour")
    in_order = group.orderBy("TransactionDT", "TransactionID")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    by_time = group.orderBy("TransactionDT")
    own = F.when(~F.col("__visitor"), F.col("TransactionAmt"))
    same_second = F.row_number().over(in_order) - F.rank().over(by_time)
    seen = visits.withColumns(
        {
            "__here": F.count(own).over(before),
            "__here_mean": F.avg(own).over(before),
            "__here_squares": F.var_pop(own).over(before) * F.count(own).over(before),
            "__here_least": F.min(own).over(before),
            "tx_last_hour": F.count("*").over(by_time.rangeBetween(-HOUR, -1)) + same_second,
        }
    ).where(~F.col("__visitor"))

    joined = seen.join(_hour_totals(rows), ["card1", "__hour"])
    n, here = F.col("__n"), F.col("__here")
    count = n + here
    gap = F.col("__here_mean") - F.col("__mean")
    mean = F.when(n == 0, F.col("__here_mean")).when(here == 0, F.col("__mean")).otherwise(
        F.col("__mean") + gap * here / count
    )
    squares = (
        F.coalesce("__squares", F.lit(0.0))
        + F.coalesce("__here_squares", F.lit(0.0))
        + F.coalesce(gap * gap * n * here / count, F.lit(0.0))
    )
    deviation = F.when(count > 1, F.sqrt(squares / (count - 1))).otherwise(0.0)
    described = joined.select(
        "TransactionID",
        F.col("card1").alias("customer_proxy"),
        count.alias("prior_tx_count"),
        mean.alias("prior_avg_amount"),
        (mean + F.lit(float(k)) * deviation).alias("amount_limit"),
        F.least("__least", "__here_least").alias("__least"),
        "TransactionAmt",
        "tx_last_hour",
    )
    # Above the limit means above some earlier amount too: rounding can't flag a constant card.
    above = (F.col("TransactionAmt") > F.col("amount_limit")) & (F.col("TransactionAmt") > F.col("__least"))
    return described.select(
        "TransactionID",
        "customer_proxy",
        "prior_tx_count",
        "prior_avg_amount",
        "amount_limit",
        flag(above).alias("amount_above_limit_flag"),
        F.col("tx_last_hour").cast("long").alias("tx_last_hour"),
    )
