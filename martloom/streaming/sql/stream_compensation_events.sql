FROM ${compensation_events}
