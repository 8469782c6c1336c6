"""Patient flow analyses: readmissions, care episodes, transfers and occupancy."""
