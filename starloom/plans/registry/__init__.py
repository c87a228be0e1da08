"""Vehicle registry jobs that load yearly files and zipped deliveries of registrations into a star schema."""
