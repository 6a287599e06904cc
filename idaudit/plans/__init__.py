"""The jobs: each takes (spark, folder) and returns a lazy DataFrame; write_* functions persist results."""
