"""DuckDB SQL stating what some jobs return, over the same tables.

The statements live beside the code of their jobs; this module only gathers
them by job name. The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from .functions.text import TOPIC_CLASSIFY_SQL
from .operators.conform import CONTENT_TYPE_TAG_SQL
from .operators.warehouse import WAREHOUSE_CONSTRAINTS_SQL

ORACLE_SQL: dict[str, str] = {
    "content_type_tag": CONTENT_TYPE_TAG_SQL,
    "topic_classify": TOPIC_CLASSIFY_SQL,
    "warehouse_constraints": WAREHOUSE_CONSTRAINTS_SQL,
}
