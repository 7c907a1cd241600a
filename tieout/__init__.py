"""Reconcile broker and exchange trade records on Spark, and track every break through to resolution."""

from tieout.board import Board
from tieout.feeds import Feeds
from tieout.operators.matching import Comparison
from tieout.rules import Rules
from tieout.sources.dataset import Dataset
from tieout.sources.warehouse import Warehouse

__all__ = ["Board", "Comparison", "Dataset", "Feeds", "Rules", "Warehouse"]
