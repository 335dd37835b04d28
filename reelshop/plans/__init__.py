"""Jobs: each reads the shop tables from a data folder, runs operators, writes, returns."""
