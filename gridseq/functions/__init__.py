"""Column expressions shared by the operators and jobs."""

from gridseq.functions.columns import (
    date_of, floor_div, md5_rank_key, norm_text, seconds_between, share,
)

__all__ = ["date_of", "floor_div", "md5_rank_key", "norm_text",
           "seconds_between", "share"]
