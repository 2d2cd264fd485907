"""Detect and redact PII using strict rules, plus boosted trees to classify looser matches."""

from pagesift.llm.pii.detector import PiiDetector
from pagesift.llm.pii.examples import made_up_examples
from pagesift.llm.pii.spans import KINDS

__all__ = ["KINDS", "PiiDetector", "made_up_examples"]
