import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_library_and_tests_stand_alone():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    for folder in ("reelshop", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            assert not pattern.search(path.read_text()), path
