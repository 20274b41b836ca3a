"""One ridge regression per request, fitted and validated in a single Spark plan.

Each request's training rows are ordered reproducibly by an MD5 of
'seed:request_id:db_id', split into the first ceil(share * n) rows for fitting
and the rest for validation. The fit needs only 15 sums x_i x_j and 5 sums
x_i y per request: a grouped aggregation that combines partially on the map
side, so a request with millions of comparables never lands in one task. The
5 x 5 solve then runs as column arithmetic on one small row per request.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MAX_NRMSE, MIN_SAMPLE, RIDGE_ALPHA, SHUFFLE_SEED, TRAIN_SHARE
from ..functions.numbering import number_rows

FEATURES = ("d_lat", "d_lon", "poi_count", "days", "one")
COEFFICIENTS = ("b_lat", "b_lon", "b_poi", "b_days", "b_one")
PAIRS = [(i, j) for i in range(5) for j in range(i, 5)]
# A request with more training rows than this is shuffled in 256 blocks, others in one.
BLOCK_ROWS = 1 << 16


def shuffle_key(seed: int = SHUFFLE_SEED) -> Column:
    """Lower-case hex MD5 of 'seed:request_id:db_id'."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("request_id").cast("string"), F.col("db_id").cast("string")))


def n_train(n: Column, share: str = TRAIN_SHARE) -> Column:
    """ceil(share * n) computed exactly in decimal arithmetic."""
    return F.ceil(F.lit(Decimal(share)) * n).cast("long")


def training_rows(
    comparables_with_counts: DataFrame,
    requests: DataFrame,
    seed: int = SHUFFLE_SEED,
    share: str = TRAIN_SHARE,
) -> DataFrame:
    """Labelled, reproducibly shuffled rows of each request, with n and in_train.

    position numbers a request's priced comparables from 0 by (shuffle key,
    db_id, latitude, longitude). The first two hex digits of the key cut large
    requests into blocks numbered by separate window tasks.
    """
    rows = comparables_with_counts.where(F.col("price").isNotNull())
    sizes = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
    first_digits = F.conv(F.substring(shuffle_key(seed), 1, 2), 16, 10).cast("long")
    numbered = number_rows(
        rows.join(sizes, "request_id"),
        order_keys=[],
        block=F.when(F.col("n") > BLOCK_ROWS, first_digits).otherwise(F.lit(0)),
        tiebreak=[shuffle_key(seed), F.col("db_id"), F.col("latitude"), F.col("longitude")],
        partition_keys=["request_id"],
        start=0,
        name="position",
    )
    req = requests.select(
        "request_id", F.col("latitude").alias("_rlat"), F.col("longitude").alias("_rlon"), "query_date"
    )
    feats = numbered.join(req, "request_id")
    return feats.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "db_id",
        (F.col("latitude").cast("double") - F.col("_rlat")).alias("d_lat"),
        (F.col("longitude").cast("double") - F.col("_rlon")).alias("d_lon"),
        F.col("poi_count").cast("long").alias("poi_count"),
        F.datediff("date_of_transfer", "query_date").cast("int").alias("days"),
        F.lit(1.0).alias("one"),
        "price",
        "n",
        (F.col("position") < n_train(F.col("n"), share)).alias("in_train"),
    )


def sample_sizes(requests: DataFrame, rows: DataFrame, share: str = TRAIN_SHARE) -> DataFrame:
    """n and n_train for every request, 0 when it has no training row."""
    sizes = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    out = requests.select("request_id").join(sizes, "request_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return out.select("request_id", n.alias("n"), n_train(n, share).alias("n_train"))


def moments(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of rows, sums of all products of features and price, and range of the price for each key."""
    x = [F.col(c).cast("double") for c in FEATURES]
    y = F.col("price").cast("double")
    aggs = [F.count(F.lit(1)).alias("m"), F.sum(y * y).alias("yy"), (F.max("price") - F.min("price")).alias("price_range")]
    aggs += [F.sum(x[i] * x[j]).alias(f"s{i}{j}") for i, j in PAIRS]
    aggs += [F.sum(x[i] * y).alias(f"t{i}") for i in range(5)]
    return rows.groupBy(*keys).agg(*aggs)


def _cholesky_solve(alpha: float | Column) -> list[tuple[str, Column]]:
    """Staged columns solving (S + m alpha I) b = t by an unrolled 5 x 5 Cholesky.

    The matrix is symmetric positive definite for m >= 1, so no pivoting is
    needed. Each step is its own column, so the plan never repeats a subterm.
    """
    steps: list[tuple[str, Column]] = []
    for i in range(5):
        for j in range(i + 1):
            acc = F.col(f"s{j}{i}")
            if i == j:
                acc = acc + F.col("m").cast("double") * F.lit(alpha)
            for k in range(j):
                acc = acc - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            steps.append((f"l{i}{j}", F.sqrt(acc) if i == j else acc / F.col(f"l{j}{j}")))
    for i in range(5):
        acc = F.col(f"t{i}")
        for k in range(i):
            acc = acc - F.col(f"l{i}{k}") * F.col(f"z{k}")
        steps.append((f"z{i}", acc / F.col(f"l{i}{i}")))
    for i in reversed(range(5)):
        acc = F.col(f"z{i}")
        for k in range(i + 1, 5):
            acc = acc - F.col(f"l{k}{i}") * F.col(f"b{k}")
        steps.append((f"b{i}", acc / F.col(f"l{i}{i}")))
    return steps


def ridge_coefficients(rows: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """b = (X'X + m alpha I)^-1 X'y over each request's m training-split rows.

    The constant is an ordinary, penalised column and nothing is standardised.
    One row per request with at least one training row.
    """
    return solved(moments(rows.where("in_train"), "request_id"), alpha)


def solved(sums: DataFrame, alpha: float | Column, *settings: str) -> DataFrame:
    """The ridge coefficients for each row of moments, which may carry ``settings`` columns."""
    for name, expr in _cholesky_solve(alpha):
        sums = sums.withColumn(name, expr)
    return sums.select(
        "request_id",
        *settings,
        F.col("m").cast("long").alias("n_train"),
        *[F.col(f"b{i}").alias(name) for i, name in enumerate(COEFFICIENTS)],
    )


def score() -> Column:
    """b . x for a row joined to its request's coefficients."""
    return sum(
        (F.col(f).cast("double") * F.col(b) for f, b in zip(FEATURES, COEFFICIENTS)),
        F.lit(0.0),
    )


def holdout_scores(rows: DataFrame, coefficients: DataFrame) -> DataFrame:
    held = rows.where(~F.col("in_train")).join(coefficients.drop("n_train"), "request_id")
    return held.select("request_id", "position", "db_id", "price", score().alias("predicted"))


def fitted_values(rows: DataFrame, coefficients: DataFrame) -> DataFrame:
    train = rows.where("in_train").join(coefficients.drop("n_train"), "request_id")
    return train.select("request_id", "position", "db_id", "price", score().alias("fitted"))


def held_out_errors(sums: DataFrame, coefficients: DataFrame) -> DataFrame:
    """The columns of ``validation_metrics`` from the moments of held-out rows, which need not be read again."""
    b = [F.col(c) for c in COEFFICIENTS]
    squares = F.col("yy") - 2 * sum((b[i] * F.col(f"t{i}") for i in range(5)), F.lit(0.0))
    squares += sum((b[i] * b[j] * F.col(f"s{i}{j}") * (1 if i == j else 2) for i, j in PAIRS), F.lit(0.0))
    rmse = F.sqrt(F.greatest(squares, F.lit(0.0)) / F.col("m"))
    return sums.join(coefficients.drop("n_train"), "request_id").select(
        "request_id",
        F.col("m").alias("n_test"),
        rmse.alias("rmse"),
        "price_range",
        F.when(F.col("price_range") != 0, rmse / F.col("price_range")).alias("nrmse"),
    )


def validation_metrics(sizes: DataFrame, scores: DataFrame) -> DataFrame:
    """RMSE and range-normalised RMSE on held-out rows, per request with n >= 1."""
    err = F.col("price").cast("double") - F.col("predicted")
    per = scores.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_nt"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.max("price") - F.min("price")).cast("long").alias("price_range"),
    )
    out = sizes.where(F.col("n") >= 1).select("request_id").join(per, "request_id", "left")
    nrmse = F.when(
        F.col("rmse").isNotNull() & (F.col("price_range") != 0), F.col("rmse") / F.col("price_range")
    )
    return out.select(
        "request_id",
        F.coalesce(F.col("_nt"), F.lit(0)).cast("long").alias("n_test"),
        "rmse",
        "price_range",
        nrmse.alias("nrmse"),
    )


def status_column(min_sample: int = MIN_SAMPLE, max_nrmse: float = MAX_NRMSE) -> Column:
    """'no_data', 'inaccurate' or 'ok' from n, nrmse, rmse and price_range."""
    inaccurate = (
        (F.col("n") < min_sample)
        | F.coalesce(F.col("nrmse") > max_nrmse, F.lit(False))
        | F.coalesce((F.col("price_range") == 0) & (F.col("rmse") > 0), F.lit(False))
    )
    return F.when(F.col("n") == 0, F.lit("no_data")).when(inaccurate, F.lit("inaccurate")).otherwise(F.lit("ok"))


def request_status(sizes: DataFrame, metrics: DataFrame, **thresholds) -> DataFrame:
    joined = sizes.join(metrics.select("request_id", "rmse", "price_range", "nrmse"), "request_id", "left")
    return joined.select("request_id", "n", "nrmse", status_column(**thresholds).alias("status"))


# Ridge penalties and left-out features that ``compare_settings`` tries by default.
ALPHAS = (0.001, 0.01, 0.1, 1.0)
DROPPED = {"none": (), "place": ("d_lat", "d_lon"), "poi": ("poi_count",), "days": ("days",)}


def compare_settings(
    rows: DataFrame,
    sizes: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    dropped: Mapping[str, Sequence[str]] = DROPPED,
) -> DataFrame:
    """Held-out error of every ridge penalty with every set of features left out.

    All settings share one pass over the training rows: a request's sums are
    taken once, and a left-out feature's sums are set to zero, which makes its
    coefficient zero and leaves the others as if it were absent. Returns one row
    per setting with the number of held-out rows, their root mean squared error
    and how many requests the setting makes 'ok'.
    """
    keys = ["alpha", "dropped"]
    pairs = [(float(a), name) for a in alphas for name in dropped]
    settings = [
        F.struct(F.lit(a).alias("alpha"), F.lit(name).alias("dropped"), F.array(*[F.lit(f in dropped[name]) for f in FEATURES]).alias("_gone"))
        for a, name in pairs
    ]
    sums = moments(rows.where("in_train"), "request_id").select("*", F.inline(F.array(*settings)))
    gone = [F.col("_gone")[i] for i in range(len(FEATURES))]
    kept = {f"s{i}{j}": F.when(gone[i] | gone[j], 0.0).otherwise(F.col(f"s{i}{j}")) for i, j in PAIRS}
    kept |= {f"t{i}": F.when(gone[i], 0.0).otherwise(F.col(f"t{i}")) for i in range(len(FEATURES))}
    coefficients = solved(sums.withColumns(kept), F.col("alpha"), *keys)
    held = rows.where(~F.col("in_train")).join(coefficients.drop("n_train"), "request_id")
    err = F.col("price").cast("double") - score()
    each = held.groupBy("request_id", *keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("_squares"),
        (F.max("price") - F.min("price")).alias("price_range"),
    )
    rmse = F.sqrt(F.col("_squares") / F.col("n_test"))
    judged = each.join(sizes, "request_id").withColumns(
        {"rmse": rmse, "nrmse": F.when(F.col("price_range") != 0, rmse / F.col("price_range"))}
    )
    total = judged.groupBy(*keys).agg(
        F.sum("n_test").alias("n_test"),
        F.sqrt(F.sum("_squares") / F.sum("n_test")).alias("rmse"),
        F.count_if(status_column() == "ok").alias("ok_requests"),
    )
    return rows.sparkSession.createDataFrame(pairs, "alpha double, dropped string").join(total, keys, "left").select(
        *keys, F.coalesce("n_test", F.lit(0)).alias("n_test"), "rmse", F.coalesce("ok_requests", F.lit(0)).alias("ok_requests")
    )
