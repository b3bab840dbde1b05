"""Warehouse storage backends and the loads and merges that populate them."""
