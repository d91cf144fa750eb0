"""State, port and country lookup tables, with helpers to filter and decode records."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import is_one_of
from landfall.operators.joins import broadcast_if_small, fits_size_limit
from landfall.sources import schemas

# Maps each top-level field of the lookup document (a string-to-string object) to its two-column schema.
DOCUMENT_MEMBERS = {
    "us_state_code": schemas.STATE_CODES_SCHEMA,
    "city_codes": schemas.PORT_CODES_SCHEMA,
    "immigration_codes": schemas.COUNTRY_CODES_SCHEMA,
}

INLINE_LIMIT_BYTES = 128 * 1024


class Lookups:
    """The state, port and country lookup tables. Codes match exactly and labels are kept verbatim.

    The lookup strategy depends on file size. Very small tables are inlined as an ``IN`` predicate, which is pushed
    down to the scan and is much cheaper per row than a join. Small tables are broadcast, and anything larger uses
    a shuffle join.
    """

    def __init__(
        self, state_codes: DataFrame, port_codes: DataFrame, country_codes: DataFrame
    ):
        self._lists = {"state_code": state_codes, "port_code": port_codes}
        self._country_codes = country_codes

    @classmethod
    def from_document(cls, spark: SparkSession, path: str) -> "Lookups":
        """Load all three lookups from one JSON document. A missing lookup or duplicate key fails on evaluation."""
        schema = ", ".join(
            f"{member} map<string, string>" for member in DOCUMENT_MEMBERS
        )
        document_df = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")

        def explode_lookup(member: str, columns: list[str]) -> DataFrame:
            sorted_keys = f"sort_array(map_keys({member}))"
            duplicate_keys = f"transform(array({sorted_keys}), keys -> filter(keys, (key, at) -> key = get(keys, at + 1)))[0]"
            validated_map = f"""
                CASE WHEN {member} IS NULL THEN raise_error('The lookup document has no member {member}')
                     WHEN size({duplicate_keys}) > 0 THEN raise_error('{member} repeats the key ' || {duplicate_keys}[0])
                     ELSE {member} END"""
            return document_df.selectExpr(
                f"explode({validated_map}) AS ({', '.join(columns)})"
            )

        return cls(
            *(
                explode_lookup(member, table_schema.names)
                for member, table_schema in DOCUMENT_MEMBERS.items()
            )
        )

    @cached_property
    def states(self) -> DataFrame:
        """``state_code, state``. The source is keyed by name, so this raises if two names share a code."""
        states_df = self._lists["state_code"]
        inline_codes = self._inline_codes.get("state_code")
        if inline_codes is None or len(set(inline_codes)) < len(inline_codes):
            for code, name_count in (
                states_df.groupBy("state_code").count().where("count > 1").take(1)
            ):
                raise ValueError(f"{name_count} state names share the code {code!r}")
        return states_df.selectExpr("state_code", "state_name AS state")

    @property
    def state_codes(self) -> DataFrame:
        """The distinct ``state_code`` values."""
        return self._lists["state_code"].selectExpr("state_code").distinct()

    @property
    def ports(self) -> DataFrame:
        """``port_code, city``."""
        return self._lists["port_code"]

    @property
    def port_codes(self) -> DataFrame:
        """The ``port_code`` values, which are the unique keys of the port lookup."""
        return self.ports.selectExpr("port_code")

    def entries(self) -> DataFrame:
        """Return the union of all three lookups as ``lookup, code, label``."""
        states_df = self.states.selectExpr(
            "'state' AS lookup", "state_code AS code", "state AS label"
        )
        ports_df = self.ports.selectExpr("'port'", "port_code", "city")
        countries_df = self._country_codes.selectExpr(
            "'country'", "country_code", "country"
        )
        return states_df.union(ports_df).union(countries_df)

    def keep_listed(self, df: DataFrame, *columns: str) -> DataFrame:
        """Filter to rows where every given column (``state_code``, ``port_code``) has a match in its lookup."""
        for column in columns:
            if column in self._inline_codes:
                df = df.where(is_one_of(column, self._inline_codes[column]))
            else:
                df = df.join(
                    broadcast_if_small(self._lists[column]), column, "left_semi"
                )
        return df

    def mark_listed(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a non-null lookup match flag (``state_code_listed``, ``port_code_listed``) for each given column."""
        for column in columns:
            if column in self._inline_codes:
                match_expr = is_one_of(column, self._inline_codes[column])
            else:
                lookup_df = (
                    self._lists[column].selectExpr(column, "true AS _found").distinct()
                )
                df = df.join(broadcast_if_small(lookup_df), column, "left")
                match_expr = "_found"
            df = df.selectExpr("*", f"{match_expr} IS TRUE AS {column}_listed").drop(
                "_found"
            )
        return df

    def with_state_name(self, df: DataFrame) -> DataFrame:
        """Add the ``state`` name by joining on ``state_code``, dropping unmatched rows."""
        return df.join(broadcast_if_small(self.states), "state_code")

    def with_city(self, df: DataFrame) -> DataFrame:
        """Add the ``city`` label by joining on ``port_code``, dropping unmatched rows."""
        return df.join(broadcast_if_small(self.ports), "port_code")

    def with_country(
        self,
        df: DataFrame,
        code_col: str = "origin_code",
        label_col: str = "origin_country",
    ) -> DataFrame:
        """Left join the country label on a numeric country code. Unmatched codes get a null label."""
        return df.join(
            self._numbered_countries.toDF(code_col, label_col), code_col, "left"
        )

    @cached_property
    def _numbered_countries(self) -> DataFrame:
        # Records store country codes as numbers, so only lookup codes in canonical integer form can match.
        countries_df = self._country_codes.selectExpr(
            "try_cast(country_code AS int) AS number", "*"
        )
        return broadcast_if_small(
            countries_df.where("string(number) = country_code").selectExpr(
                "number", "country"
            )
        )

    @cached_property
    def _inline_codes(self) -> dict[str, list[str]]:
        """State and port codes by column, collected in one job. Empty if the lookups are too large to inline."""
        states_df, ports_df = (
            df.selectExpr(f"'{column}'", column) for column, df in self._lists.items()
        )
        codes_df = states_df.union(ports_df)
        if not fits_size_limit(codes_df, INLINE_LIMIT_BYTES):
            return {}
        rows = codes_df.collect()
        return {
            column: [code for code_col, code in rows if code_col == column]
            for column in self._lists
        }
