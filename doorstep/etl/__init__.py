"""Transform raw rows into loaded tables, joined order lines and nested order documents."""
