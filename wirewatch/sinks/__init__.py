"""Writers: the partitioned daily store, named CSV and text exports."""
