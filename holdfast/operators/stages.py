"""Cleaning and feature selection as stages of a ``pyspark.ml.Pipeline``.

These stages work with any MLlib classifier, are refitted on each fold by ``CrossValidator``, and are
saved and loaded with their pipeline.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from holdfast.operators.cleaning import CleaningThresholds, CleaningModel, fit_cleaning
from holdfast.operators.features import FeatureChain, fit_feature_chains
from holdfast.schema import TARGET, categorical_attributes, numeric_attributes


def _make_param(name: str, doc: str, converter=TypeConverters.toFloat) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    defaults: dict[str, Any] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(labelCol=TARGET, **self.defaults)
        self._set(**params)

    def _attributes(self, df: DataFrame) -> tuple[list[str], list[str]]:
        unlabelled_df = df.drop(self.getLabelCol())
        return numeric_attributes(unlabelled_df), categorical_attributes(unlabelled_df)


class FittedCleaner(_Stage, Model):
    """Applies the fitted cleaning rules. Columns without a rule pass through unchanged."""

    rules = _make_param("rules", "the fitted rules as JSON", TypeConverters.toString)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = CleaningModel.from_json(json.loads(self.getOrDefault(self.rules)))
        columns_with_rules = {rule.column_name for rule in model.rules}
        return model.transform(
            dataset,
            [name for name in dataset.columns if name not in columns_with_rules],
        )


class Cleaner(_Stage, Estimator):
    """Fits all three cleaning stages to the attributes of a customer table."""

    null_pct = _make_param(
        "null_pct", "columns with a higher percentage of nulls are dropped"
    )
    target_corr = _make_param(
        "target_corr",
        "incomplete numeric columns with a weaker label correlation are dropped",
    )
    p_value = _make_param(
        "p_value",
        "incomplete text columns with a higher chi-square p-value are dropped",
    )
    fence_rate = _make_param(
        "fence_rate", "outliers lie this many interquartile ranges beyond the quartiles"
    )
    collinearity = _make_param(
        "collinearity", "columns that correlate more with an earlier one are dropped"
    )
    defaults = asdict(CleaningThresholds())

    def _fit(self, dataset: DataFrame) -> FittedCleaner:
        thresholds = CleaningThresholds(
            **{name: self.getOrDefault(name) for name in self.defaults}
        )
        numeric_cols, text_cols = self._attributes(dataset)
        model = fit_cleaning(
            dataset, numeric_cols, thresholds, self.getLabelCol(), text_cols
        )
        return FittedCleaner(rules=json.dumps(model.to_json()))


class FittedFeatureSelector(_Stage, HasOutputCol, Model):
    """Adds the selected features as a vector column."""

    chain = _make_param(
        "chain", "the fitted scaling and features as JSON", TypeConverters.toString
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        chain = FeatureChain.from_json(json.loads(self.getOrDefault(self.chain)))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(chain.values()))


class FeatureSelector(_Stage, HasOutputCol, Estimator):
    """Fits scaling and selects from one-hot indicators, scaled attributes and interaction terms by ANOVA F-score."""

    k = _make_param("k", "how many features to keep", TypeConverters.toInt)
    defaults = {"k": 10, "outputCol": "features"}

    def _fit(self, dataset: DataFrame) -> FittedFeatureSelector:
        numeric_cols, text_cols = self._attributes(dataset)
        [chain] = fit_feature_chains(
            dataset,
            numeric_cols,
            self.getOrDefault(self.k),
            text=text_cols,
            target=self.getLabelCol(),
        )
        return FittedFeatureSelector(
            chain=json.dumps(chain.to_json()), outputCol=self.getOutputCol()
        )
