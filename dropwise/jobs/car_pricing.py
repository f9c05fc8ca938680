"""Car price estimation using market averages and a regression model trained on historical adverts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    replace,
    substring_index,
    trim,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from dropwise import storage
from dropwise.functions.labels import price_tier
from dropwise.functions.numbers import is_positive
from dropwise.operators.aggregates import aggregate
from dropwise.operators.clipping import clipped_means
from dropwise.operators.joins import enrich
from dropwise.operators.relational import filter_rows, all_not_null, project
from dropwise.operators.sketches import quantile_estimates
from dropwise.session import cached
from dropwise.sources.drop_folder import DropFolder, read_stream
from dropwise.sources.feeds import CAR_ADS
from dropwise.streaming.run import Run
from dropwise.streaming.sinks import to_epoch_folders, to_files
from dropwise.streaming.tables import SnapshotTable, read_output

MARKET_KEYS = ["car", "model", "model_year"]

# Fraction of prices winsorized in each tail before training, to limit the effect of placeholder prices such as 1.
_OUTLIER_FRACTION = 0.01


def store_market_prices(adverts: DataFrame, output: str) -> DataFrame:
    """Store the mean price and the number of priced adverts per make, model and year as a lookup table."""
    priced_ads = filter_rows(adverts, is_positive("price")).where(
        all_not_null(*MARKET_KEYS)
    )
    market_prices = aggregate(
        priced_ads, MARKET_KEYS, market_price=avg("price"), market_ads=count("*")
    )
    return SnapshotTable.store(output, market_prices)


def compare_with_market(
    spark: SparkSession, source: DropFolder, output: str, run: Run, *, market: str
) -> StreamingQuery:
    """Enrich priced adverts with their tier and price ratio, using the `market` table from `store_market_prices`."""
    priced_ads = filter_rows(read_stream(spark, source, CAR_ADS), is_positive("price"))
    enriched_ads = project(
        enrich(priced_ads, read_output(spark, market), MARKET_KEYS, "left"),
        *MARKET_KEYS,
        "price",
        price_tier=price_tier(col("price")),
        market_price="market_price",
        market_ads="market_ads",
        price_ratio=col("price") / col("market_price"),
    )
    return to_epoch_folders(enriched_ads, output, run)


def clip_make_prices(adverts: DataFrame) -> DataFrame:
    """Compute the mean price per make after iteratively removing outliers, such as placeholder prices."""
    priced_ads = filter_rows(adverts, is_positive("price")).where(all_not_null("car"))
    return clipped_means(priced_ads, "car", "price").withColumnsRenamed(
        {"row_count": "ad_count", "passes": "rounds"}
    )


def _categorical_features() -> Column:
    """Build an array of trimmed, lowercase categorical features, such as `["car=x", "model=x/y", ...]`."""
    features = {
        name: trim(name)
        for name in ("car", "body", "eng_type", "registration", "drive")
    }
    features["model"] = concat_ws("/", trim("car"), trim("model"))
    return array(
        *(lower(concat_ws("=", lit(name), value)) for name, value in features.items())
    )


def _numeric_features() -> dict[str, Column]:
    """Build scaled numeric features. Out-of-range values are treated as missing to keep predictions finite."""
    year = col("model_year")
    mileage = col("mileage")
    decades = when(year.between(1950, 2050), (year - 2010) / 10)
    # Mileage is expected in thousands, but some sellers enter the unscaled value.
    mileage_k = when(mileage.between(0, 999), mileage).when(
        mileage.between(999, 999_000), mileage / 1000
    )
    litres = substring_index(
        replace(trim("eng_v"), lit(","), lit(".")), " ", 1
    ).try_cast("double")
    features = {
        "decades": decades,
        "distance": mileage_k / 100,
        "litres": when(litres.between(0, 10), litres),
    }
    return {
        **{name: coalesce(value, lit(0.0)) for name, value in features.items()},
        **{
            f"{name}_unknown": value.isNull().cast("double")
            for name, value in features.items()
        },
        "decades_squared": coalesce(decades * decades, lit(0.0)),
    }


def train_price_model(adverts: DataFrame, model: str) -> int:
    """Fit a ridge regression on log price and save it to the new directory `model`.

    Categorical features are one-hot encoded, so each observed make, model or other category has its own coefficient.

    Returns the number of priced adverts used for training. If there are none, the directory is left empty.
    """
    numeric_features = _numeric_features()
    priced_ads = filter_rows(adverts, is_positive("price"))
    with cached(
        project(
            priced_ads,
            traits=_categorical_features(),
            **numeric_features,
            log_price=log("price"),
        )
    ) as train_df:
        tail_quantiles = quantile_estimates(
            "log_price", [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION]
        )
        row_count, bounds = train_df.agg(count("*"), tail_quantiles).first()
        if row_count == 0:
            storage.make_folder(adverts.sparkSession, model)
            return 0
        stages = [
            CountVectorizer(
                inputCol="traits", outputCol="trait_flags", vocabSize=2**31 - 1
            ),
            VectorAssembler(
                inputCols=["trait_flags", *numeric_features], outputCol="features"
            ),
            # The L2 penalty has about the weight of one advert, shrinking rare car models towards their make.
            LinearRegression(
                regParam=1 / row_count, standardization=False, solver="l-bfgs", tol=1e-4
            ),
        ]
        target = least(greatest("log_price", lit(bounds[0])), lit(bounds[1]))
        Pipeline(stages=stages).fit(train_df.withColumn("label", target)).save(model)
    return row_count


def estimate_prices(
    spark: SparkSession, source: DropFolder, output: str, run: Run, *, model: str
) -> StreamingQuery:
    """Append each advert with the price predicted by the saved `model`, or null if there was no training data."""
    if not storage.exists(spark, model):
        raise FileNotFoundError(model)
    adverts = read_stream(spark, source, CAR_ADS)
    if storage.list_children(spark, model):
        scored = PipelineModel.load(model).transform(
            adverts.withColumns(
                {"traits": _categorical_features(), **_numeric_features()}
            )
        )
    else:
        scored = adverts.withColumn("prediction", lit(None).cast("double"))
    estimates = project(
        scored, *MARKET_KEYS, "mileage", "price", estimated_price=exp("prediction")
    )
    return to_files(estimates, output, run)
