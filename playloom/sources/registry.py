"""Experiment tracking in plain tables: one row per training run, with models keyed by run ID."""

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from playloom.operators.factors import FactorModels
from playloom.sources.store import Store
