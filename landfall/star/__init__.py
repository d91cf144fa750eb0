"""The star schema: DataFrame transformations for the three dimensions, the fact table and border entries."""
