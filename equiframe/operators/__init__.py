"""Reusable DataFrame operators: version selection, series scans, ranks, selections and bins."""

from equiframe.operators.rank import average_rank, dense_rank_desc, top_rows
from equiframe.operators.series import series_metrics
from equiframe.operators.versions import latest_versions

__all__ = ["average_rank", "dense_rank_desc", "latest_versions", "series_metrics", "top_rows"]
