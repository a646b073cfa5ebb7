"""Command-line interface: ``python -m bibliomart <command>``. The exit code is 0 only on success."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bibliomart.cli.arguments import build_parser
from bibliomart.plans.sync import LandingMismatchError
from bibliomart.session import build_session
from bibliomart.sources.commits import CommitConflictError
from bibliomart.sources.database import DatabaseError

log = logging.getLogger(__name__)
