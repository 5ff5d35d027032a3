"""DuckDB statements of what some queries return, used to test the Spark jobs.

`star_models.sql` defines the staging, star and report models as common table
expressions over the raw extracts (registered as views under their names);
each `<query>.sql` file is the final SELECT of one query over those models.
The rounding is written with integer arithmetic, as in the Spark jobs, so the
two engines agree digit for digit.
"""

from __future__ import annotations

from importlib import resources
