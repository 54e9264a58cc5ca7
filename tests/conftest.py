from tests.fixtures import (
    awkward_dir,
    empty_dir,
    lake,
    large_data_plans,
    sample_dir,
    spark,
)

__all__ = [
    "awkward_dir",
    "empty_dir",
    "lake",
    "large_data_plans",
    "sample_dir",
    "spark",
]
