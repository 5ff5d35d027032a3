"""Multi-step jobs: the model graph, warehouse build, nightly export, incremental merge."""

from scorestar.plans.models import AssessmentModels

__all__ = ["AssessmentModels"]
