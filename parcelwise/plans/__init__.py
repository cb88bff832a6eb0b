"""Plans: named jobs that wire sources, operators and sinks together."""
