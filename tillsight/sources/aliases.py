"""Find the columns of an export whatever its shop system calls them."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Accepted header aliases per standard field, in priority order (lower-case, stripped).
LINE_ALIASES = {
    "invoice": ["invoice", "invoiceno", "invoice no", "invoicenumber"],
    "date": ["invoicedate", "date"],
    "customer": ["customer id", "customerid", "custid", "cust id"],
    "stock": ["stockcode", "sku", "productcode", "product code"],
    "quantity": ["quantity", "qty", "count"],
    "price": ["price", "unitprice", "unit price"],
    "description": ["description", "desc"],
}

OPTIONAL_FIELDS = ("description",)


class MissingColumns(KeyError):
    """An export lacks fields; ``accepted`` holds the header names that would supply each of them."""

    def __init__(self, accepted: dict[str, list[str]]):
        self.accepted = accepted
        super().__init__("; ".join(f"no column for {field}: name it {' or '.join(map(repr, names))}" for field, names in accepted.items()))


def resolve_columns(columns: list[str], aliases: dict[str, list[str]] = LINE_ALIASES,
                    optional: tuple[str, ...] = OPTIONAL_FIELDS, exact: bool = False) -> dict[str, str | None]:
    """The column that holds each field, None for optional fields that are absent.

    A field takes the column with the earliest of its aliases. Letter case and
    outer blanks of header names don't matter unless ``exact``. Of columns with
    the same name the first counts.
    """
    offers: dict[str, list[tuple[int, int]]] = {field: [] for field in aliases}
    for place, column in enumerate(columns):
        name = column if exact else column.strip().lower()
        for field, names in aliases.items():
            if name in names:
                offers[field].append((names.index(name), place))
    chosen = {field: columns[min(found)[1]] if found else None for field, found in offers.items()}
    if lacking := {field: aliases[field] for field in aliases if chosen[field] is None and field not in optional}:
        raise MissingColumns(lacking)
    return chosen


def column_by_alias(df: DataFrame, names: list[str]) -> str | None:
    return resolve_columns(df.columns, {"wanted": names}, optional=("wanted",))["wanted"]
