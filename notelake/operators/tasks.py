"""Parse effort markers in task descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notelake.functions.text import strip

# Trailing tokens that denote effort levels 1, 2 and 3.
EFFORT_MARKS = ("+", "++", "+++")


def parse_task_effort(tasks: DataFrame) -> DataFrame:
    """Move a trailing effort marker from `descricao` to `quantidade_esforco`; 'c++' doesn't match."""
    description = F.col("descricao")
    last_token = F.substring_index(description, " ", -1)
    effort = F.when(last_token.isin(*EFFORT_MARKS), F.length(last_token))
    clean_description = strip(F.left(description, F.length(description) - effort))
    return tasks.withColumns(
        {
            "descricao": F.coalesce(clean_description, description),
            "quantidade_esforco": F.coalesce(effort, F.col("quantidade_esforco")),
        }
    )
