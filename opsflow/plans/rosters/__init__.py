"""Staff roster pipelines that compare customer workbooks with master sheets to find new users."""
