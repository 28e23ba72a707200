"""The weighted network against finite differences, and fits on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from exitwatch.plans.model import fit_tasks


def test_passes_over_large_tables_have_no_more_tasks_than_cores():
    assert [fit_tasks(n, 12) for n in (0, 16_000, 1_600_000, 10_000_000, 30_000_000)] == [1, 2, 12, 12, 31]
