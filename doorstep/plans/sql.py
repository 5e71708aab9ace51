"""Reference DuckDB SQL for the queries, written for clarity rather than scale."""

from importlib.resources import files
from string import Template


def build_standalone_sql(query: str, after_feed: bool = False) -> str:
    """Prepend the CTEs in `relations.sql` to a query so it depends only on the raw exports.

    With `after_feed`, the CTEs reflect the data after the change feed is merged into the orders.
    `later_documents` always contains the post-merge documents, regardless of `after_feed`.
    """
    template = Template((files(__package__) / "relations.sql").read_text("utf-8"))
    ctes = template.substitute(
        orders="merged_orders" if after_feed else "exported_orders"
    )
    if "later_documents" in query:
        ctes += f", later_documents AS ({build_standalone_sql('FROM order_documents', after_feed=True)})\n"
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def load_query_sql(name: str, after_feed: bool = False) -> str:
    """Load the standalone SQL for a query by area and name, such as `reports/top_late_states`."""
    return build_standalone_sql(
        (files(__package__) / f"{name}.sql").read_text("utf-8"), after_feed
    )
