"""Publishing, landing, compacting and auditing message topics."""
