"""Preprocessing rules as ``pyspark.ml.Pipeline`` stages, for use with any MLlib estimator or tuner."""

import json
from collections.abc import Collection
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabwright.operators.rules import PreprocessingRules, fit_rules_by_type
from tabwright.operators.scaling import Scaler
from tabwright.operators.summary import TOP_CATEGORIES


class RuleModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Model that applies fitted preprocessing rules and is persisted with its pipeline."""

    rulesJson = Param(
        Params._dummy(),
        "rulesJson",
        "the fitted rules as JSON",
        TypeConverters.toString,
    )

    def __init__(self, rules: PreprocessingRules | None = None):
        super().__init__()
        if rules is not None:
            self._set(rulesJson=json.dumps(asdict(rules)))

    def getRules(self) -> PreprocessingRules:
        fields = json.loads(self.getOrDefault(self.rulesJson))
        return PreprocessingRules(
            **fields
            | {
                "scalers": {
                    name: Scaler(*scaler) for name, scaler in fields["scalers"].items()
                }
            }
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.getRules().apply(dataset)


class RuleEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that fits preprocessing rules for every numeric and string column not in ``exclude``."""

    exclude = Param(
        Params._dummy(),
        "exclude",
        "columns that get no rules",
        TypeConverters.toListString,
    )
    top = Param(
        Params._dummy(),
        "top",
        "the most values that a vocabulary holds",
        TypeConverters.toInt,
    )

    def __init__(self, exclude: Collection[str] = (), top: int = TOP_CATEGORIES):
        super().__init__()
        self._set(exclude=list(exclude), top=top)

    def _fit(self, dataset: DataFrame) -> RuleModel:
        return RuleModel(
            fit_rules_by_type(
                dataset, self.getOrDefault(self.exclude), self.getOrDefault(self.top)
            )
        )
