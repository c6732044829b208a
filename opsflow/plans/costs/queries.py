"""Cost jobs that run on the `cost_responses` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from opsflow.plans.inventory.instances import compute_instances
from opsflow.sources.database import configured_or_embedded, read_database_table
from opsflow.sources.tables import read_table
from opsflow.storage import materialize, scratch_folder

REPORT_START = "2023-09-01"
REPORT_END = "2023-10-01"
COMPUTE_SERVICE = "Virtual Compute"
LEDGER_TABLE = "costs"
