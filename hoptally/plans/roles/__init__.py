"""Roles: resolving each instance's access role from nested association and profile records."""
