"""Multi-step jobs: loads of landed files into the tables, and the whole report run."""
