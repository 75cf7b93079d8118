"""The CRM warehouse: loads source files through a clean layer into a star schema."""
