import pytest

pytest.register_assert_rewrite("tests.example", "tests.support")
