"""Validate, moderate and summarise feeds of restaurant reviews on Apache Spark."""

from platesift.batch.corrections import erase_reviews, withdraw_run
from platesift.batch.runs import process_reviews, resume_run
from platesift.functions.schema_document import SchemaError
from platesift.policy import Policy
from platesift.runtime import build_session
from platesift.sources.store import ReviewStore
from platesift.sources.views import register_views

__all__ = [
    "Policy",
    "ReviewStore",
    "SchemaError",
    "build_session",
    "erase_reviews",
    "process_reviews",
    "register_views",
    "resume_run",
    "withdraw_run",
]
