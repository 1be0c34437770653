"""Study configuration: date range, train and test years, labels and random seed."""

from dataclasses import dataclass
from datetime import date

_SATURDAY = 5


@dataclass(frozen=True)
class Study:
    """Configuration of the panel's date range, baseline period and train/test split.

    Attributes:
        first_week: the Saturday that ends the panel's first week.
        last_week: the Saturday that ends its last week.
        outbreak: weeks that end before this date form the mortality baseline.
        train_year: the epi-year used to train models.
        test_year: the later epi-year used to evaluate them.
        seed: the random seed for folds, bootstrap samples and cluster initialization.
        national_total: the death feed's label for the national aggregate, which is not treated as an area.
    """

    first_week: date = date(2020, 1, 25)
    last_week: date = date(2023, 12, 30)
    outbreak: date = date(2020, 3, 7)
    train_year: int = 2021
    test_year: int = 2022
    seed: int = 20200125
    national_total: str = "All Areas"

    def __post_init__(self) -> None:
        if (
            self.first_week.weekday() != _SATURDAY
            or self.last_week.weekday() != _SATURDAY
        ):
            raise ValueError("first_week and last_week must be Saturdays")
        if self.last_week < self.first_week:
            raise ValueError("last_week lies before first_week")
        if self.test_year <= self.train_year:
            raise ValueError("test_year must come after train_year")


DEFAULT_STUDY = Study()
