"""Surveillance of wrong-patient orders in hospital records, built on Apache Spark."""

from slipwatch.sources.catalog import Binding, Sources
from slipwatch.sources.outputs import Outputs
from slipwatch.study import Period, Study

__all__ = ["Binding", "Outputs", "Period", "Sources", "Study"]
