"""Stock analytics derived from movements: balances, price history and lot lineage."""
