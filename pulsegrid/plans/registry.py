"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.plans import clickstream, coview, dictionary, issues, messages, oplog, topics

Job = Callable[[SparkSession, str], DataFrame]
