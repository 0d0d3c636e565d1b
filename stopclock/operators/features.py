"""Prepare the delay model's inputs: route selection, temporal split, features and scaling.

The fitted state is small by construction: a fixed number of routes, one row per calendar day,
at most eleven categories and fourteen pairs of statistics. It is applied as literals, not joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from stopclock.functions.numeric import clip, encode_cyclic
from stopclock.operators.ranking import global_row_number, top_n
from stopclock.operators.reports import WEATHER_MEASURES
from stopclock.settings import DEFAULTS, Settings

TRAIN, VALIDATION, TEST = "train", "val", "test"

# Cyclic calendar fields with their periods, and the hours of the morning and evening peaks.
CYCLES = {"hour": 24, "minute": 60, "weekday": 7, "month": 12}
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# Categorical columns with the prefixes of their one-hot indicator features.
INDICATOR_PREFIXES = {"route_type": "rt_", "weather_category": "wc_"}

CYCLIC_FEATURES = [
    f"{name}_{component}" for name in CYCLES for component in ("sin", "cos")
]
CONTINUOUS_FEATURES = [*CYCLIC_FEATURES, *WEATHER_MEASURES, "rain_x_rush"]
NUMERIC_FEATURES = [
    *CYCLIC_FEATURES,
    *WEATHER_MEASURES,
    "is_weekend",
    "is_rush_hour",
    "rain_x_rush",
]

# The mart columns that features are computed from.
SOURCE_COLUMNS = [*CYCLES, "is_weekend", *WEATHER_MEASURES, *INDICATOR_PREFIXES]

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SCALE = 1e-9


def _select_top_routes(routes: DataFrame, settings: Settings) -> DataFrame:
    return top_n(routes, settings.model_routes, desc("events"), "route_id")


def busiest_routes(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the top routes by event count. The others have too few sequences to train on."""
    return _select_top_routes(
        events.groupBy("route_id").agg(count("*").alias("events")), settings
    )


def _indicator_names() -> list[Column]:
    return [
        concat(lit(prefix), column) for column, prefix in INDICATOR_PREFIXES.items()
    ]


@dataclass(frozen=True)
class TrainingScope:
    """The busiest routes, and the sorted dates and indicators of their events with non-null delays."""

    routes: Sequence[str]
    dates: Sequence[date]
    indicators: Sequence[str]
    clip_seconds: int

    @classmethod
    def of(cls, events: DataFrame, settings: Settings = DEFAULTS) -> TrainingScope:
        """Collect the routes, dates and indicators in one pass over the mart."""

        def collect_labelled_values(value: Column) -> Column:
            return collect_set(when(F.col("delays") > 0, value))

        group_counts = events.groupBy("route_id", "date_iso", *INDICATOR_PREFIXES).agg(
            count("*").alias("events"), count("delay_seconds").alias("delays")
        )
        routes = group_counts.groupBy("route_id").agg(
            F.sum("events").alias("events"),
            collect_labelled_values(F.col("date_iso")).alias("dates"),
            concat(*map(collect_labelled_values, _indicator_names())).alias(
                "indicators"
            ),
        )
        top_routes = _select_top_routes(routes, settings).collect()
        return cls(
            routes=[route.route_id for route in top_routes],
            dates=sorted({day for route in top_routes for day in route.dates}),
            indicators=sorted(
                {name for route in top_routes for name in route.indicators}
            ),
            clip_seconds=settings.clip_seconds,
        )

    def split(self) -> Column:
        """Split the dates chronologically into train, validation and test, roughly 80/10/10.

        Both cutoffs are inclusive, so 30 dates split 25/3/2, and ten leave the test set empty.
        """
        dates = self.dates or [date.max]
        train_end, validation_end = (
            dates[len(dates) * decile // 10] for decile in (8, 9)
        )
        day = F.col("date_iso")
        split_expr = when(day <= train_end, TRAIN).when(
            day <= validation_end, VALIDATION
        )
        return split_expr.otherwise(TEST)

    def labelled(self, events: DataFrame) -> DataFrame:
        """Return the in-scope events with their ``split`` and their clipped delay as ``label``."""
        delay = F.col("delay_seconds")
        in_scope_df = events.filter(
            F.col("route_id").isin(list(self.routes)) & delay.isNotNull()
        )
        return in_scope_df.withColumns(
            {"label": clip(delay, self.clip_seconds), "split": self.split()}
        )


def with_features(events: DataFrame) -> DataFrame:
    """Add the unscaled numeric features. Null rain is filled with zero; other nulls are kept."""
    cyclic_cols = [
        col
        for name, period in CYCLES.items()
        for col in encode_cyclic(F.col(name), period)
    ]
    rain = coalesce("rain", lit(0.0))
    is_rush_hour = F.col("hour").isin(*RUSH_HOURS).cast("int")
    return events.withColumns(
        {
            **dict(zip(CYCLIC_FEATURES, cyclic_cols, strict=True)),
            "rain": rain,
            "is_weekend": F.col("is_weekend").cast("int"),
            "is_rush_hour": is_rush_hour,
            "rain_x_rush": rain * is_rush_hour,
        }
    )


def one_hot_features(labelled_df: DataFrame) -> DataFrame:
    """Return the one-hot index, name and count of each observed route type and weather category."""
    pair_counts = labelled_df.groupBy(*INDICATOR_PREFIXES).count()
    indicators = pair_counts.select(
        explode(array(*_indicator_names())).alias("feature"), "count"
    )
    feature_counts = indicators.groupBy("feature").agg(F.sum("count").alias("ones"))
    return feature_counts.select(
        (global_row_number("feature") - 1).alias("position"), "*"
    )


def indicator_flags(indicators: Sequence[str]) -> list[Column]:
    """Return a 0/1 column for each indicator. Unseen categories are encoded as all zeros."""
    return [
        F.col(column).eqNullSafe(name.removeprefix(prefix)).cast("int")
        for name in indicators
        for column, prefix in INDICATOR_PREFIXES.items()
        if name.startswith(prefix)
    ]


def feature_table(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the label, unscaled features and ``one_hot`` indicators for each in-scope event."""
    scope = TrainingScope.of(events, settings)
    one_hot = (
        array(*indicator_flags(scope.indicators)).cast("array<int>").alias("one_hot")
    )
    keys = ["event_id", "route_id", "scheduled_time", "date_iso"]
    return with_features(scope.labelled(events)).select(
        *keys, "label", *NUMERIC_FEATURES, one_hot
    )


def temporal_split(labelled_df: DataFrame) -> DataFrame:
    """Return each date with its zero-based index, split and event count."""
    daily_counts = labelled_df.groupBy("date_iso", "split").agg(
        count("*").alias("events")
    )
    day_index = global_row_number("date_iso") - 1
    return daily_counts.select(
        "date_iso", day_index.alias("day_index"), "split", "events"
    )


def scaler_statistics(train_df: DataFrame) -> DataFrame:
    """Compute the ``mean`` and ``scale`` of each continuous feature after filling nulls with zero.

    The scale is the population standard deviation (MLlib's scaler uses the sample standard
    deviation), or 1 for a constant feature. ``filled`` counts the imputed nulls.
    """
    moments_sql = ", ".join(
        f"struct('{name}' AS feature, avg(zeroifnull({name})) AS mean, "
        f"stddev_pop(zeroifnull({name})) AS spread, count_if({name} IS NULL) AS filled)"
        for name in CONTINUOUS_FEATURES
    )
    scale = when(F.col("spread") < _MIN_SCALE, 1.0).otherwise(F.col("spread"))
    return (
        with_features(train_df)
        .selectExpr(f"array({moments_sql}) AS moments")
        .select(inline("moments"))
        .filter(isnotnull("mean"))
        .select("feature", "mean", scale.alias("scale"), "filled")
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted parameters for encoding an event as a feature vector, saved with the model."""

    indicators: Sequence[str]
    means: Mapping[str, float]
    scales: Mapping[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, indicators: Sequence[str]) -> FeatureEncoding:
        """Fit the scaling parameters on the training events only."""
        means = dict.fromkeys(CONTINUOUS_FEATURES, 0.0)
        scales = dict.fromkeys(CONTINUOUS_FEATURES, 1.0)
        for feature, mean, scale, _ in scaler_statistics(train_df).collect():
            means[feature], scales[feature] = mean, scale
        return cls(list(indicators), means, scales)

    @property
    def feature_order(self) -> list[str]:
        return [*NUMERIC_FEATURES, *self.indicators]

    def with_scaled_features(self, events: DataFrame) -> DataFrame:
        """Add the numeric features, zero-filling and standardising the continuous ones."""
        return with_features(events).withColumns(
            {
                n: (zeroifnull(n) - self.means[n]) / self.scales[n]
                for n in CONTINUOUS_FEATURES
            }
        )

    def with_vector(self, events: DataFrame) -> DataFrame:
        """Assemble all features in ``feature_order`` into a single-precision ``vector`` column."""
        feature_cols = [
            *map(F.col, NUMERIC_FEATURES),
            *indicator_flags(self.indicators),
        ]
        vector = array(*(col.cast("float") for col in feature_cols))
        return self.with_scaled_features(events).withColumn("vector", vector)
