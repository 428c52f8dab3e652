"""Final outputs of the streaming jobs after replaying a full table through them, with restarts."""

from pyspark.sql import DataFrame, SparkSession

from staylens.plans.training import fit_stack
from staylens.queries.inputs import split_subscribers, subscribers
from staylens.schema import ATTRIBUTES, KEY, LABEL
from staylens.sources.models import save_model
from staylens.sources.tables import load, read_table
from staylens.storage import scratch_folder
from staylens.streaming import tracking
from staylens.streaming.segments import track_segments
