"""Resolution of a manually maintained list of field roles against a feature table."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from tabwright.functions.columns import column_types, select_columns

# Roles exported to the training table, in export order, mapped to their allowed column types.
ROLE_TYPES = {
    "num": (NumericType,),
    "num_model": (NumericType,),
    "flag_default_false": (NumericType, BooleanType),
    "flag_default_null": (NumericType, BooleanType),
    "cat": (StringType, IntegralType),
    "flag_yn": (StringType,),
}


class FieldStatus(NamedTuple):
    field_nm: str
    field_type: str | None
    status: str
    export_no: int | None


@dataclass(frozen=True)
class RoleSelection:
    """The fields exported to the training table with their roles, in export order, and the status of every field."""

    key: str
    exported: dict[str, str]
    statuses: list[FieldStatus]

    def with_role(self, *roles: str) -> list[str]:
        return [name for name, role in self.exported.items() if role in roles]

    def with_status(self, status: str) -> list[str]:
        return [field.field_nm for field in self.statuses if field.status == status]

    def cut(self, df: DataFrame) -> DataFrame:
        """Select the key and the exported fields, in export order."""
        return select_columns(df, [self.key, *self.exported])


def resolve_field_roles(
    entries: Iterable[tuple[str | None, str | None]],
) -> dict[str, str | None]:
    """Map each field to its role from (field, role) entries, keeping the first entry for a duplicate field."""
    roles = {}
    for name, role in entries:
        if name is not None:
            roles.setdefault(name, role)
    return roles


def numeric_fields(roles: Mapping[str, str | None]) -> set[str]:
    """Return the fields whose role expects a numeric type."""
    return {
        name for name, role in roles.items() if NumericType in ROLE_TYPES.get(role, ())
    }


def select_by_role(
    df: DataFrame,
    roles: Mapping[str, str | None],
    key: str,
    exclude: Collection[str] = (),
) -> RoleSelection:
    """Select the fields to export, ordered by role as in ``ROLE_TYPES`` and then by position in ``roles``.

    Names and roles must match exactly. Every other field gets the first status that applies: ``absent``, ``key``,
    ``excluded``, ``no_role`` or ``wrong_type``.
    """
    types = column_types(df)

    def get_status(name: str) -> str:
        if name not in types:
            return "absent"
        if name == key:
            return "key"
        if name in exclude:
            return "excluded"
        if roles.get(name) not in ROLE_TYPES:
            return "no_role"
        return (
            "exported"
            if isinstance(types[name], ROLE_TYPES[roles[name]])
            else "wrong_type"
        )

    statuses = {name: get_status(name) for name in [*roles, *types]}
    exported = {
        name: role
        for role in ROLE_TYPES
        for name in roles
        if roles[name] == role and statuses[name] == "exported"
    }
    positions = {name: position for position, name in enumerate(exported, 1)}
    return RoleSelection(
        key,
        exported,
        [
            FieldStatus(name, roles.get(name), statuses[name], positions.get(name))
            for name in statuses
        ],
    )
