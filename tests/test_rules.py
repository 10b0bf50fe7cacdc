from datetime import date

import pytest

from leadloom import InputError, Rules
from leadloom.rules import read_rules


@pytest.mark.parametrize(
    "setting",
    [
        {"budget": -1},
        {"page_size": 0},
        {"title_threshold": 101},
        {"billing_key": "zip"},
        {"company_order": "first"},
        {"signal_start": date(2030, 1, 1)},
    ],
)
def test_invalid_rules_are_rejected(setting):
    with pytest.raises(InputError, match=next(iter(setting))):
        Rules(**setting)


def test_rules_file_overrides_defaults(tmp_path):
    rules_file = tmp_path / "rules.json"
    rules_file.write_text(
        '{"topics": ["Floor Care"], "signal_end": "2023-01-31", "radius_miles": 25}'
    )
    expected = Rules(
        topics=("Floor Care",), signal_end=date(2023, 1, 31), radius_miles=25.0
    )
    assert read_rules(str(rules_file)) == expected


@pytest.mark.parametrize(
    "content",
    ['{"buget": 1}', '{"topics": "Floor Care"}', '{"matchback": "no"}', "[]", "{"],
)
def test_invalid_rules_file_is_rejected(tmp_path, content):
    rules_file = tmp_path / "rules.json"
    rules_file.write_text(content)
    with pytest.raises(InputError, match="rules.json"):
        read_rules(str(rules_file))
