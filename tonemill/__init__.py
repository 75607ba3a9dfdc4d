"""Opinion mining for review texts on Apache Spark."""

from tonemill.inputs import Inputs, Locations
from tonemill.operators.features import Layout
from tonemill.operators.language import Language
from tonemill.operators.model import Model
from tonemill.streaming.feed import Pacing

__all__ = ["Inputs", "Language", "Layout", "Locations", "Model", "Pacing"]
