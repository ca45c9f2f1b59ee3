"""Jobs: one function per report, taking a session and a data folder."""
