"""DuckDB SQL stating what some jobs return, used to test them."""
