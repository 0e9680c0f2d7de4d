"""Test data builders, reference implementations of the rules, and result comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
