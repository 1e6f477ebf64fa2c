"""The monthly report marts, and their incremental refresh from the warehouse."""
