"""Load rules and contracts from TOML files, for teams that keep them in version control rather than in tables."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator
from decimal import Decimal
from importlib.resources import files
from importlib.resources.abc import Traversable

from tillhouse.entities import ENTITY_BY_NAME
from tillhouse.settings.model import ColumnContract, Policy, Rule, Settings

STANDARD_RULES = files("tillhouse.settings") / "quality_rules.toml"
STANDARD_CONTRACTS = files("tillhouse.settings") / "column_contracts.toml"

POLICY_SECTION = "policy"


def _read_sections(file: Traversable) -> dict[str, dict]:
    return tomllib.loads(file.read_text(encoding="utf-8"), parse_float=Decimal)


def _iter_entries(file: Traversable, name_key: str) -> Iterator[dict]:
    for entity, entries in _read_sections(file).items():
        if entity == POLICY_SECTION:
            continue
        if entity not in ENTITY_BY_NAME:
            raise ValueError(f"{file} has settings for the unknown entity {entity!r}")
        for name, settings in entries.items():
            limits = {
                key: str(settings[key])
                for key in ("min_value", "max_value")
                if key in settings
            }
            yield {"entity": entity, name_key: name, **settings, **limits}


def load_rules(file: Traversable = STANDARD_RULES) -> list[Rule]:
    return [Rule(**entry) for entry in _iter_entries(file, "rule_name")]


def load_contracts(file: Traversable = STANDARD_CONTRACTS) -> list[ColumnContract]:
    return [ColumnContract(**entry) for entry in _iter_entries(file, "column_name")]


def load_settings(
    rules_file: Traversable = STANDARD_RULES,
    contracts_file: Traversable = STANDARD_CONTRACTS,
) -> Settings:
    """Load rules and contracts, overriding the default policy with the files' ``[policy]`` sections."""
    policy_overrides = _read_sections(rules_file).get(
        POLICY_SECTION, {}
    ) | _read_sections(contracts_file).get(POLICY_SECTION, {})
    return Settings(
        load_rules(rules_file),
        load_contracts(contracts_file),
        Policy(**policy_overrides),
    )
