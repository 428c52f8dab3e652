SELECT * FROM {export_faults}
