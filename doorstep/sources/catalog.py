"""Stored tables exposed to SQL as catalog views that are refreshed after every write."""

import re

from doorstep.sources.tables import StoredTable

_QUALIFIED_NAME_PATTERN = re.compile(r"\w+(\.\w+)+", re.ASCII)
_NAME_MARKER_PREFIX = "_SQL_NAME_"
_PATH_PROPERTY = "doorstep.path"


class CatalogTable(StoredTable):
    """A table exposed as a typed view of its live versions, so merges show without a rewrite."""

    def expose_as(self, name: str, comment: str) -> None:
        """Register the table as a view with the qualified `name` in the session's catalog."""
        if not _QUALIFIED_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name} is not a namespace and a name of letters, digits and _."
            )
        comments = {
            field.name: field.metadata.get("comment", "") for field in self.schema
        }
        column_defs = (
            f"{column} COMMENT {_quote_sql_string(text)}"
            for column, text in comments.items()
        )
        self.folder.add_note(_NAME_MARKER_PREFIX + name, "")
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {name} ({", ".join(column_defs)}) COMMENT {_quote_sql_string(comment)}
                TBLPROPERTIES ('{_PATH_PROPERTY}' = {_quote_sql_string(self.folder.path)})
                AS {self._as_sql()}"""
        )

    def _after_write(self) -> None:
        for name in self.folder.notes(_NAME_MARKER_PREFIX):
            if self._is_known_as(name):
                self.expose_as(name, self.spark.catalog.getTable(name).description)
        super()._after_write()

    def _is_known_as(self, name: str) -> bool:
        """Check whether `name` refers to this table in the session's catalog.

        A recorded name may belong to another catalog or have been reassigned to another table.
        """
        if not self.spark.catalog.tableExists(name):
            return False
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        return properties.get(_PATH_PROPERTY) == self.folder.path

    def _as_sql(self) -> str:
        """Build the SQL equivalent of `read`. For a dropped table, the query returns no rows."""
        if not self.exists():
            null_columns = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
            return f"SELECT {', '.join(null_columns)} WHERE false"
        *deltas, snapshot = (
            f"parquet.`{v.path.replace('`', '``')}`" for v in self._live()
        )
        columns = ", ".join(self.schema.names)
        if not deltas:
            return f"SELECT {columns} FROM {snapshot}"
        changes_sql = " UNION ALL ".join(f"SELECT * FROM {delta}" for delta in deltas)
        join_condition = " AND ".join(
            f"kept.{name} <=> changed.{name}" for name in self.key
        )
        version_rank = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC)"
        return f"""
            SELECT {columns} FROM {snapshot} kept LEFT ANTI JOIN ({changes_sql}) changed ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (SELECT *, {version_rank} AS _age FROM ({changes_sql}))
            WHERE _age = 1 AND NOT _deleted"""


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
