"""Serving layer for the lap viewer: session menus, lap panels, traces and request handling."""
