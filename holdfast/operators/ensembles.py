"""MLlib's tree ensembles without their per-tree Python wrappers.

When PySpark looks up the params of a fitted or loaded ensemble, it evaluates the ``trees`` property and
wraps every tree in a Python object, which costs thousands of JVM calls. These subclasses disable that
property. Fitting, scoring and the persistence format are unchanged from MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)


class TreeGroup(RandomForestClassificationModel):
    trees = None

    @classmethod
    def load(cls, path: str) -> TreeGroup:
        return cls(RandomForestClassificationModel.read()._jread.load(path))


class TreeSequence(GBTClassificationModel):
    trees = None

    @classmethod
    def load(cls, path: str) -> TreeSequence:
        return cls(GBTClassificationModel.read()._jread.load(path))

    def first(self, n: int) -> TreeSequence:
        """Return the model truncated to its first ``n`` trees. Only the JVM class exposes the required constructor."""
        java_model = self._java_obj
        args = (
            java_model.uid(),
            java_model.trees()[:n],
            java_model.treeWeights()[:n],
            java_model.numFeatures(),
        )
        return TreeSequence(self._new_java_obj(java_model.getClass().getName(), *args))


class TreeGroupEstimator(RandomForestClassifier):
    def _create_model(self, java_model) -> TreeGroup:
        return TreeGroup(java_model)


class TreeSequenceEstimator(GBTClassifier):
    def _create_model(self, java_model) -> TreeSequence:
        return TreeSequence(java_model)
